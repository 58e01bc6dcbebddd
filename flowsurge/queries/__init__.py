"""Predefined queries. Each takes a session and the folder of input tables and returns a DataFrame.

Each module's ``*_sql`` counterpart provides reference implementations in plain DuckDB SQL, which
the tests compare the results against.
"""
