"""Loaders for public tokenizer files. Files are read on the driver and broadcast, so executors need no local copy."""

import base64
import json
import os
import re
from pathlib import Path

import pyarrow as pa

from holdshort.llm.words import split_spans

BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_PIECES = "byte_bpe_multi_50k.tiktoken"
# Latin, Greek and Cyrillic characters that are classified as letters in every Unicode version.
_PLAIN_WORD_PATTERN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def read_byte_bpe(path: str | None = None) -> str:
    """Read the JSON definition of a byte-level BPE tokenizer. Defaults to ``BYTE_BPE`` in ``$TOKENIZER_DIR``.

    Tokenizers whose tokens could extend from a word into whitespace are rejected. Padding and
    truncation are disabled.
    """
    definition = json.loads(
        _resolve_tokenizer_path(path, BYTE_BPE).read_text(encoding="utf-8")
    )
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = definition["normalizer"] or pre_tokenizer.get("add_prefix_space")
    is_standard_bpe = (
        model["type"] == "BPE"
        and not model.get("dropout")
        and not model.get("ignore_merges")
    )
    if (
        not splits_words
        or alters_text
        or not is_standard_bpe
        or any(map(_is_unsupported_special_token, definition["added_tokens"]))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return json.dumps(definition | {"truncation": None, "padding": None})


def as_pre_token(span: str) -> str | None:
    """Encode ``span`` in the byte-level alphabet if it is a plain word (a single pre-token); otherwise return None."""
    return (
        span.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        if _PLAIN_WORD_PATTERN.fullmatch(span)
        else None
    )


def read_pieces(path: str | None = None) -> list[bytes]:
    """Return the subword pieces in a rank file, plus all single bytes.

    Defaults to ``MULTILINGUAL_PIECES`` in ``$TOKENIZER_DIR``.
    """
    lines = _resolve_tokenizer_path(path, MULTILINGUAL_PIECES).read_bytes().splitlines()
    pieces = {base64.b64decode(line.split()[0]) for line in lines if line} | {
        bytes([byte]) for byte in range(256)
    }
    return sorted(pieces - {b""})


def _is_unsupported_special_token(special: dict) -> bool:
    """Return whether a special token could cross a span boundary or occur inside a plain word."""
    spans, _ = split_spans(pa.array([f"a{special['content']}!"]))
    is_context_dependent = (
        special["lstrip"]
        or special["rstrip"]
        or special["single_word"]
        or special["content"].isalpha()
    )
    return is_context_dependent or not any(
        special["content"] in span for span in spans.to_pylist()
    )


def _resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of {default_name}, or name its folder in TOKENIZER_DIR"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)
