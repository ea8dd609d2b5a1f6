"""Count tokens in texts using a published vocabulary file."""

import base64
import hashlib
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, SparkSession

from tillwatch.llm.words import map_texts

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

MAX_VOCABULARY_BYTES = 64 * 2**20

# Pre-tokenisation regex for byte-level BPE. Rank files don't include it.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex lookahead overflows the stack at about a million consecutive spaces, so long runs are counted in chunks.
_MAX_WHITESPACE_RUN = 2**18

TokenCounter = Callable[[str], int]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a `.tiktoken` rank file, a Hugging Face `.json` file or a SentencePiece `.model`."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a vocabulary from a local directory (default: `$TOKENIZER_DIR`). Executors don't need the file."""
        path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
        if path.suffix not in _COUNTER_LOADERS:
            raise ValueError(f"{name} is none of {', '.join(_COUNTER_LOADERS)}")
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{name} is larger than {MAX_VOCABULARY_BYTES} bytes")
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file name plus a content hash, so counts from a modified file are never added to older counts."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def count(self, spark: SparkSession, text: Column) -> Column:
        """Count the tokens in the full text, or 0 if it is null. Special tokens are neither added nor recognised."""
        broadcast_vocab = spark.sparkContext.broadcast(self.content)
        load_counter = _COUNTER_LOADERS[Path(self.name).suffix]
        counter_cache = []

        def count_batch(texts: list[bytes]) -> pa.Array:
            if not counter_cache:
                counter_cache.append(load_counter(broadcast_vocab.value))
            return pa.array(
                [counter_cache[0](text.decode(errors="replace")) for text in texts],
                pa.int64(),
            )

        return map_texts(count_batch, "bigint", text)


def _load_tiktoken_counter(content: bytes) -> TokenCounter:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        whitespace_runs = (
            re.finditer(r"\s{2,}", text) if len(text) > _MAX_WHITESPACE_RUN else ()
        )
        split_points = [
            offset
            for run in whitespace_runs
            for offset in range(run.start(), run.end(), _MAX_WHITESPACE_RUN)[1:]
        ]
        return sum(
            len(encoding.encode_ordinary(text[start:end]))
            for start, end in zip(
                [0, *split_points], [*split_points, None], strict=True
            )
        )

    return count_tokens


def _load_huggingface_counter(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_huggingface_counter,
    ".model": _load_sentencepiece_counter,
}
