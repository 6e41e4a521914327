"""Unoptimized reference implementations of the operators, run on a dict of texts keyed by id."""

import hashlib
import os
import re
import string
import struct
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import xxhash
from tokenizers import Tokenizer


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(tokens, width):
    count = max(len(tokens) - width + 1, 1) if tokens else 0
    return [" ".join(tokens[start : start + width]) for start in range(count)]


@cache
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def pieces(texts, capacity=2048):
    for doc_id, text in texts.items():
        ids = [*token_ids(text), 0]
        end_offsets = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for chunk_index, end in enumerate(end_offsets):
            chunk = ids[max(end - capacity, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            yield doc_id, chunk_index, end - len(chunk), len(chunk), checksum


def exact_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        yield from ((i, min(ids), len(ids), i == min(ids), sha256(text)) for i in ids)


def simhash(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for shingle in shingles(split_words(lowercased), 4)
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def hamming_components(fingerprints, max_distance):
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    edges = (
        (int(src), int(dst))
        for src, value in zip(ids, values)
        for dst in ids[np.bitwise_count(values ^ value) <= max_distance]
    )
    return components(fingerprints, edges)


def simhash_groups(texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    for doc_id, root in hamming_components(fingerprints, 4).items():
        yield doc_id, f"{fingerprints[doc_id]:016x}", root


def remove_duplicate_spans(texts, width=20):
    seen = set()
    for doc_id in sorted(texts):
        tokens, removed = split_words(texts[doc_id]), set()
        for start in range(len(tokens) - width + 1):
            window = " ".join(tokens[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduped_text = " ".join(
            word for index, word in enumerate(tokens) if index not in removed
        )
        yield doc_id, len(tokens), len(removed), deduped_text


def contamination(texts, items, threshold=0.8):
    def build_shingle_set(text):
        normalized = re.sub(
            f"[{re.escape(string.punctuation)}]", " ", (text or "").lower()
        )
        return set(shingles(split_words(normalized), 5))

    benchmark_shingles = [
        (item_id, build_shingle_set(text)) for item_id, text in set(items)
    ]
    for doc_id, text in texts.items():
        doc_shingles = build_shingle_set(text)
        for item_id, item_shingles in benchmark_shingles:
            if (
                item_shingles
                and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
            ):
                overlap = len(item_shingles & doc_shingles)
                yield doc_id, item_id, len(item_shingles), overlap, overlap / len(
                    item_shingles
                )


def _extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def _is_valid_card_number(match):
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def compute_span_digests(texts, rules):
    for doc_id, text in texts.items():
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, is_valid)) in enumerate(rules.items())
            for match in re.finditer(pattern, text or "")
            if is_valid(match)
        )
        counts = [sum(span[2] == kind for span in spans) for kind in rules]
        yield doc_id, *counts, sha256(
            ",".join(f"{k}:{start}:{end}" for start, _, k, end in spans)
        )
