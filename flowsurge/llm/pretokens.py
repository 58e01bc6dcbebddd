"""Load a BPE ``tokenizer.json`` file and split text into pre-tokens, within which BPE merges apply."""

import json
import unicodedata
from pathlib import Path

import regex
from tokenizers import Tokenizer

# Default split regex of the byte-level pre-tokenizer, used unless the file defines its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_LEVEL_ALPHABET = "".join(
    (
        chr(256 + _NON_PRINTABLE_BYTES.index(byte))
        if byte in _NON_PRINTABLE_BYTES
        else chr(byte)
    )
    for byte in range(256)
)

SUPPORTED_STEPS = {"NFC", "Lowercase", "Replace", "Split", "ByteLevel"}
# Model, preprocessing and added-token options that would change the tokenization.
UNSUPPORTED_OPTIONS = (
    "add_prefix_space",
    "continuing_subword_prefix",
    "dropout",
    "ignore_merges",
    "lstrip",
    "normalized",
    "rstrip",
    "single_word",
)


def load_tokenizer(path: str) -> Tokenizer:
    """Load and validate a tokenizer from a local file. Executors receive what they need by broadcast.

    Raises:
        ValueError: If the tokenizer is not a byte-level BPE, or uses unsupported steps or options.
    """
    content = Path(path).read_text(encoding="utf-8")
    spec = json.loads(content)
    steps = _preprocessing_steps(spec)
    step_types = {step["type"] for step in steps}
    if spec["model"]["type"] != "BPE" or "ByteLevel" not in step_types:
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    components = [spec["model"], *steps, *spec["added_tokens"]]
    unsupported = [
        name
        for name in UNSUPPORTED_OPTIONS
        if any(component.get(name) for component in components)
    ]
    unsupported += step_types - SUPPORTED_STEPS
    if any(
        step["type"] == "Replace" and step["pattern"] != {"Regex": r"\s+"}
        for step in steps
    ):
        unsupported.append("replacing anything but white space")
    if len(_split_patterns(steps)) != 1:
        unsupported.append("splitting by anything but one pattern")
    if unsupported:
        raise ValueError(f"Not supported in {path}: {', '.join(unsupported)}")
    return Tokenizer.from_str(content)


def encode_byte_level(pretoken: str) -> str:
    """Encode a pre-token in the byte-level alphabet."""
    return pretoken.encode().decode("latin-1").translate(BYTE_LEVEL_ALPHABET)


def decode_byte_level(encoded: str) -> bytes:
    """Decode a string in the byte-level alphabet to raw bytes."""
    return bytes(map(BYTE_LEVEL_ALPHABET.index, encoded))


class PretokenSplitter:
    """Splits texts into the same pre-tokens as its tokenizer, but several times faster.

    Python and the tokenizer use different Unicode versions, so each character is checked against
    both when first seen. Text containing a character they disagree on falls back to the tokenizer.

    Attributes:
        special_ids: Mapping from special token to id. Each special token is a separate pre-token.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        spec = json.loads(tokenizer.to_str())
        steps = _preprocessing_steps(spec)
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._pattern = regex.compile(_split_patterns(steps)[0])
        self._kinds = {step["type"] for step in steps}
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._agreed: set[str] = set()

    def split(self, text: str) -> list[str]:
        """Split a text into normalised pre-tokens, preserving order."""
        pretokens = []
        for segment in self._special.split(text):
            if segment in self.special_ids:
                pretokens.append(segment)
            elif self._is_plain(segment):
                pretokens += self._by_pattern(segment)
            else:
                pretokens += self._by_tokenizer(segment)
        return pretokens

    def _is_plain(self, text: str) -> bool:
        if "NFC" in self._kinds and not unicodedata.is_normalized("NFC", text):
            return False
        if not self._agreed.issuperset(text):
            for character in set(text) - self._agreed:
                probe = character.join(["a", " 1", " !", "  ", "a '", " ", "", ""])
                if self._by_pattern(probe) != self._by_tokenizer(probe):
                    return False
                self._agreed.add(character)
        return True

    def _by_pattern(self, text: str) -> list[str]:
        text = text.lower() if "Lowercase" in self._kinds else text
        return self._pattern.findall(text, concurrent=False)

    def _by_tokenizer(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            decode_byte_level(pretoken).decode()
            for pretoken, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def _preprocessing_steps(spec: dict) -> list[dict]:
    """Return the normalisation and pre-tokenization steps as a flat list."""
    stages = [
        (spec["normalizer"], "normalizers"),
        (spec["pre_tokenizer"], "pretokenizers"),
    ]
    return [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]


def _split_patterns(steps: list[dict]) -> list[str]:
    custom_patterns = [
        step["pattern"].get("Regex", "") for step in steps if step["type"] == "Split"
    ]
    byte_level_steps = [step for step in steps if step["type"] == "ByteLevel"]
    return custom_patterns + [
        BYTE_LEVEL_PATTERN for step in byte_level_steps if step.get("use_regex", True)
    ]
