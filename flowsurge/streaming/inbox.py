"""Streaming version of the report job, which processes each IP list as it arrives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowsurge.functions.kickoffs import LIST_NAME_PATTERN
from flowsurge.operators.lists import UPLOAD
from flowsurge.plans.report import StoredReport, report_on_uploads, triage_uploads
from flowsurge.schemas import BINARY, LONG, STRING, TIMESTAMP, UPLOADS, schema
from flowsurge.session import collect_control_rows
from flowsurge.settings import DEFAULT_WINDOW, MatchWindow
from flowsurge.sources import ip_lists
from flowsurge.sources.files import HIDDEN_PREFIXES, FileEntry, FileStore, escape_glob
from flowsurge.sources.tables import Journal
from flowsurge.sources.warehouse import Warehouse
from flowsurge.streaming.job import MAX_FILE_AGE, StreamJob

BINARY_FILE = schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)
HANDLED_UPLOADS = schema(UPLOADS, status=STRING, reason=STRING)


class ReportInbox(StreamJob):
    """Updates the report table from the IP lists that arrive in an inbox directory.

    A file stream skips paths that it has seen, but a corrected list may reuse a name. The stream
    therefore reads timestamped subdirectories of the inbox, and :meth:`sweep` stages top-level
    files into them. The stream carries only file metadata; contents are read as splittable text,
    so no list has to fit in one row.

    The ``handled`` journal records every upload with its status and any rejection reason. It also
    prevents a late-arriving upload from overwriting a newer one.
    """

    has_state = False

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        inbox: str,
        archive: str,
        window: MatchWindow = DEFAULT_WINDOW,
        name_pattern: str = LIST_NAME_PATTERN,
    ) -> None:
        if inbox.rstrip("/") == archive.rstrip("/"):
            raise ValueError("The archive must not be the inbox itself")
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.inbox = inbox
        self.archive = archive
        self.window = window
        self.name_pattern = name_pattern
        self.report = StoredReport(self.spark, f"{folder}/report")
        self.handled = Journal(self.spark, f"{folder}/handled", HANDLED_UPLOADS)
        self._store = FileStore(self.spark)

    def arrivals(self, files_per_batch: int = 100) -> DataFrame:
        """Return a stream with the ``path`` and ``modified`` time of each new list."""
        return (
            self.spark.readStream.format("binaryFile")
            .schema(BINARY_FILE)
            .options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)
            .load(f"{self._waiting_folders}/*")
            .select("path", "modificationTime")
            .toDF(*ip_lists.LISTED_FILES.names)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._handle(ip_lists.as_uploads(batch_df, self.name_pattern))

    def sweep(self, files_per_batch: int = 100) -> None:
        """Process all files in the inbox and move them to the archive.

        Files are archived only after the stream has committed their batches, so a retried batch
        still finds them. Files with invalid names are archived before the stream starts, because
        it cannot list some of them. Hidden files may be uploads in progress and are left in place.
        """
        unstaged_files = self._store.files_in(escape_glob(self.inbox))
        for files in ip_lists.in_steps(
            [*unstaged_files, *self._store.files_in(self._waiting_folders)]
        ):
            misnamed_uploads = self._describe(files).filter("ko_timestamp IS NULL")
            if not misnamed_uploads.isEmpty():
                self._handle(misnamed_uploads)
                self._archive(misnamed_uploads)
        for entry in unstaged_files:
            if not entry.is_hidden and self._store.exists(entry.path):
                ip_lists.file_away(self._store, entry.path, entry.modified, self.inbox)
        self.run(self.arrivals(files_per_batch))

        for files in ip_lists.in_steps(self._store.files_in(self._waiting_folders)):
            # A file stream skips zero-byte files, but they must still be processed as empty lists.
            if empty_files := [entry for entry in files if entry.size == 0]:
                self._handle(self._describe(empty_files))
            self._archive(self._describe(files))

    def result(self) -> DataFrame:
        return self.report.table.read()

    def _describe(self, files: Sequence[FileEntry]) -> DataFrame:
        return ip_lists.describe_uploads(self.spark, files, self.name_pattern)

    def _handle(self, incoming: DataFrame) -> None:
        processed = self.handled.read()
        unprocessed = incoming.join(processed, UPLOAD, "left_anti")
        uploads = triage_uploads(unprocessed, processed, self.warehouse.match_calendar)
        report_on_uploads(
            self.warehouse, uploads, self.report, self.window, self.name_pattern
        )
        self.handled.append([upload.entry(self.handled) for upload in uploads])

    def _archive(self, uploads: DataFrame) -> None:
        """Archive the uploads that are recorded in the journal, except hidden files."""
        for upload in collect_control_rows(
            uploads.join(self.handled.read(), UPLOAD, "left_semi")
        ):
            if not upload.file_name.startswith(HIDDEN_PREFIXES):
                ip_lists.file_away(
                    self._store, upload.path, upload.uploaded_at, self.archive
                )

    @property
    def _waiting_folders(self) -> str:
        return f"{escape_glob(self.inbox)}/*"
