"""Encode documents to BPE token ids and decode them back using a compiled automaton.

Encoding and decoding are row-wise operations and require no shuffle.
"""

import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from flowsurge.llm.automaton import TokenAutomaton
from flowsurge.llm.batches import batch_column
from flowsurge.llm.documents import sanitize_text
from flowsurge.llm.pretokens import PretokenSplitter, load_tokenizer, decode_byte_level
from flowsurge.llm.words import lengths_to_offsets

# Encoding cache limits per Python worker: maximum entries and maximum word length in characters.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1 << 19, 32

ROUND_TRIP_SCHEMA = (
    "struct<token_ids: array<int>, token_bytes: binary, decoded: string>"
)


class BpeCodec:
    """Byte-level BPE codec, compiled once from a ``tokenizer.json`` file and broadcast.

    All methods return one row per input row and preserve the input columns.

    Raises:
        ValueError: If the tokenizer uses a feature that the automaton does not support.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        tokenizer = load_tokenizer(tokenizer_path)
        spec = json.loads(tokenizer.to_str())
        model, decoder = spec["model"], spec["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(
                f"Not supported in {tokenizer_path}: decoder {decoder['type']}"
            )
        end_of_word_suffix = model["end_of_word_suffix"] or ""
        automaton = TokenAutomaton(model["vocab"], model["merges"], end_of_word_suffix)
        splitter = PretokenSplitter(tokenizer)
        id_to_bytes = {
            token_id: (
                decode_byte_level(token)
                if decoder and token not in splitter.special_ids
                else token.encode()
            )
            for token, token_id in tokenizer.get_vocab().items()
        }
        self._encoder = spark.sparkContext.broadcast(_Encoder(splitter, automaton))
        self._decoder = spark.sparkContext.broadcast(
            _Decoder(id_to_bytes, b"" if decoder else b" ")
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` into a ``token_ids`` column, which is empty for null or empty text.

        No extra tokens are inserted, and no truncation or padding is applied. A special token that
        appears in the text is encoded as a single id.
        """
        encoder = self._encoder
        token_ids = batch_column(
            lambda texts: encoder.value.encode(texts), "array<int>", sanitize_text()
        )
        return docs.withColumn("token_ids", token_ids)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` text column.

        A tokenizer with a byte-level decoder reconstructs the text. Without a decoder, the token
        strings are joined with spaces. Special tokens are kept, null and unknown ids are skipped,
        and a null array decodes to an empty string.
        """
        decoder = self._decoder
        decoded = batch_column(
            lambda token_ids: decoder.value.decode(token_ids), "string", "token_ids"
        )
        return encoded_df.withColumn("decoded", decoded)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run :meth:`encode` and :meth:`decode` in one Python worker instead of two.

        Also adds ``token_bytes``: the ids packed as little-endian 32-bit integers for training.
        """
        encoder, decoder = self._encoder, self._decoder
        field_names = ["token_ids", "token_bytes", "decoded"]

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = encoder.value.encode(texts)
            token_bytes = [
                ids.values.to_numpy().astype("<u4").tobytes() for ids in token_ids
            ]
            return pa.StructArray.from_arrays(
                [token_ids, token_bytes, decoder.value.decode(token_ids)], field_names
            )

        result = batch_column(encode_and_decode, ROUND_TRIP_SCHEMA, sanitize_text())
        return docs.withColumns({name: result[name] for name in field_names})


class _Decoder:
    """Decodes token ids by looking up their bytes and joining them with a separator."""

    def __init__(self, id_to_bytes: dict[int, bytes], separator: bytes) -> None:
        self._labels = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )
        self._separator = pa.scalar(separator, pa.large_binary())

    def decode(self, token_ids: pa.Array) -> list[str]:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._labels)))
        )
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(token_lists, self._separator).to_pylist()
        return [text.decode(errors="replace") for text in texts]


class _Encoder(dict):
    """Encoder that caches packed token ids per pre-token and runs the automaton on a cache miss."""

    def __init__(self, splitter: PretokenSplitter, automaton: TokenAutomaton) -> None:
        self._splitter = splitter
        self._automaton = automaton

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokenized = map(self._splitter.split, texts.to_pylist())
        packed_ids = [b"".join(map(self.__getitem__, words)) for words in pretokenized]
        ids = np.frombuffer(b"".join(packed_ids), np.intc)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, packed_ids))) // ids.itemsize, ids
        )

    def __missing__(self, word: str) -> bytes:
        special_ids = self._splitter.special_ids
        token_ids = (
            [special_ids[word]]
            if word in special_ids
            else self._automaton.encode(word.encode())
        )
        packed_ids = array("i", token_ids).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be cached early.
            for _ in range(REMEMBERED_WORDS // 2):
                self.popitem()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = packed_ids
        return packed_ids
