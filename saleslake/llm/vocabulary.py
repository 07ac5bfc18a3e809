"""Count tokens with a public vocabulary file, through the library that reads its format."""

import hashlib
import json
import os
from collections.abc import Callable
from importlib import metadata
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from saleslake.llm.arrays import lengths_to_offsets, chunk_slices, raw_bytes

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CHUNK_BYTES = 1 << 22
_TEXTS_PER_CALL = 2048
# What a worker remembers of the pieces that it has counted: about 60 MB.
_MAX_CACHED_PIECES = 600_000
_MAX_CACHED_PIECE_BYTES = 32


class Vocabulary:
    """A `tokenizers` JSON file or a `sentencepiece` model. It is read once and sent to the tasks.

    Counts have no begin, end or other added tokens, and no truncation or padding. Special strings
    inside a text are treated as the library does by default.
    """

    def __init__(self, path: str | Path) -> None:
        path = Path(path)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path.name} is neither a .json nor a .model vocabulary")
        self._library = _LIBRARIES[path.suffix]
        self._content = path.read_bytes()
        self._counts_by_piece = path.suffix == ".json" and _splits_at_spaces(
            self._content
        )
        self._encode: Callable[[list[str]], list] | None = None
        self._memo: dict[bytes, int] = {}

    @property
    def version(self) -> str:
        """A digest that changes with the file's content and with the library's release."""
        release = f"{self._library} {metadata.version(self._library)}\n"
        return hashlib.sha256(release.encode() + self._content).hexdigest()

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens in each non-null text."""
        counts = np.zeros(len(texts), np.int64)
        if self._counts_by_piece:
            for rows in chunk_slices(texts, _CHUNK_BYTES):
                counts[rows] = self._count_by_piece(texts[rows])
        else:
            for rows in chunk_slices(texts):
                counts[rows] = self._count_whole(
                    texts[rows].cast(pa.large_binary()).to_pylist()
                )
        return counts

    def _count_by_piece(self, texts: pa.Array) -> np.ndarray:
        """Cut the texts where no token can span the cut, and encode each different piece once."""
        data, offsets = raw_bytes(texts)
        # Before a space that follows visible ASCII or a character of U+00C0 to U+07FF.
        follows_visible = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F)
        follows_visible |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[2:-1] = (data[2:] == 0x20) & follows_visible
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
        pieces = pieces.dictionary_encode()
        counts = self._count_remembering(
            pieces.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.diff(
            lengths_to_offsets(counts[pieces.indices.to_numpy()])[
                cuts.searchsorted(offsets)
            ]
        )

    def _count_remembering(self, pieces: np.ndarray) -> np.ndarray:
        memo = self._memo
        counts = np.array([memo.get(piece, -1) for piece in pieces], np.int64)
        unknown = pieces[counts < 0].tolist()
        counts[counts < 0] = counted = self._count_whole(unknown)
        if len(memo) + len(unknown) > _MAX_CACHED_PIECES:
            memo.clear()
        pairs = zip(unknown, counted, strict=True)
        memo.update(pair for pair in pairs if len(pair[0]) <= _MAX_CACHED_PIECE_BYTES)
        return counts

    def _count_whole(self, texts: list[bytes]) -> list[int]:
        self._encode = self._encode or self._load()
        decoded = (text.decode(errors="replace") for text in texts)
        calls = map(list, batched(decoded, _TEXTS_PER_CALL))
        return [len(tokens) for call in calls for tokens in self._encode(call)]

    def _load(self) -> Callable[[list[str]], list]:
        if self._library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda texts: processor.encode(texts, num_threads=1)
        # A task has one core, and the library would otherwise start a thread for each it sees.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )


def _splits_at_spaces(content: bytes) -> bool:
    """Whether a text may be counted in pieces that end before a space."""
    settings = json.loads(content)
    splitter = settings.get("pre_tokenizer") or {}
    return (
        settings.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space", True)
        and not any(
            token.get("lstrip") or token.get("rstrip") or " " in token["content"]
            for token in settings.get("added_tokens", [])
        )
    )
