"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from threadmood.llm.arrays import segment_offsets, segment_ids, positions_in_segment
from threadmood.llm.documents import select_texts
from threadmood.llm.tasks import kept, map_texts, to_utf8_bytes
from threadmood.llm.vocabularies import WordCache, read_tokenizer_file
from threadmood.llm.words import to_binary_array

MAX_SEQUENCE_LENGTH = 2048
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNKS_PER_CALL = 256


def tokenize_into_pieces(
    docs_df: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
    tokenizer: str = DEFAULT_TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Only documents longer than `capacity` are split, and only their
    first piece may be shorter than that. A null or empty text yields one piece containing `eos_id`.
    See the `documents` module for how null and duplicate ids, extra columns and empty tables are
    handled.
    """
    tokenizer_json = read_tokenizer_file(tokenizer, tokenizer_dir)
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        ids, offsets = kept(CachingEncoder, tokenizer_bc.value).encode(
            to_utf8_bytes(batch["text"])
        )
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        pieces_per_doc = -(-doc_lengths // capacity)
        doc_idx = segment_ids(pieces_per_doc)
        piece_idx = positions_in_segment(pieces_per_doc)
        end = (
            doc_lengths[doc_idx] - (pieces_per_doc[doc_idx] - 1 - piece_idx) * capacity
        )
        length = np.minimum(end, capacity)
        id_bytes = to_binary_array(
            ids.tobytes(), segment_offsets(length) * TOKEN_ID_DTYPE.itemsize
        )
        yield batch["doc_id"].take(doc_idx), piece_idx, end - length, length, id_bytes

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(select_texts(docs_df), tokenize_batch, schema)


class CachingEncoder:
    """Encoder that matches the output of `tokenizers` but encodes each distinct word only once."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_spaces(json.loads(tokenizer_json))
        # A byte-level vocabulary represents each byte of a token as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo = WordCache(self._encode_chunks)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        buffer = b"".join(texts)
        text_offsets = segment_offsets([len(text) for text in texts])
        is_boundary = self._sure_cuts(buffer)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(buffer, boundaries).dictionary_encode()
        _, offsets, data = (
            self._memo.look_up(chunks.dictionary).take(chunks.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets, np.int64, len(boundaries)) // TOKEN_ID_DTYPE.itemsize
        )
        ids = np.frombuffer(data, TOKEN_ID_DTYPE, token_offsets[-1])
        return ids, token_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[bytes]:
        """Encode chunks, batching them into one call where no token can span their boundaries."""
        buffer = b"".join(chunks)
        offsets = segment_offsets([len(chunk) for chunk in chunks])
        is_call_boundary = ~self._sure_cuts(buffer)[offsets]
        is_call_boundary[::_CHUNKS_PER_CALL] = is_call_boundary[-1] = True
        for first, last in pairwise(np.flatnonzero(is_call_boundary).tolist()):
            joined = buffer[offsets[first] : offsets[last]].decode()
            (encoding,) = self._tokenizer.encode_batch_fast(
                [joined], add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
            boundaries = offsets[first + 1 : last] - offsets[first]
            splits = (
                np.searchsorted(segment_offsets(self._token_bytes[ids]), boundaries)
                * TOKEN_ID_DTYPE.itemsize
            )
            data = ids.tobytes()
            yield from [
                data[start:end] for start, end in pairwise([0, *splits.tolist(), None])
            ]

    def _sure_cuts(self, buffer: bytes) -> np.ndarray:
        return (
            _mark_word_ends(buffer)
            if self._by_word
            else np.zeros(len(buffer) + 1, bool)
        )


def _splits_before_spaces(config: dict) -> bool:
    """Return True if no token can span a visible character and the whitespace after it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and all(
            re.fullmatch("[!-~]+", token["content"]) and not token["rstrip"]
            for token in added_tokens
        )
    )


def _mark_word_ends(buffer: bytes) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a known non-whitespace character."""
    data = np.frombuffer(b"\0\0\0" + buffer + b"\0", np.uint8)
    current = data[3:]
    prev1 = data[2:-1]
    prev2 = data[1:-2]
    prev3 = data[:-3]
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    maybe_whitespace = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - 0xE1 <= 2)
    return ((current == ord(" ")) | (current == ord("\n"))) & ~maybe_whitespace
