"""Expected results of the corpus queries, computed from Parquet tables in plain Python without Spark or SQL."""

import hashlib
import html
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from patronlens.llm.queries import EXPORT_TOKENIZER, PACKING_TOKENIZER, URL_RULES
from tests.llm import brute_force

LICENSE_KEYWORDS = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values(),
            strict=True,
        )
    )


def read_documents(folder: str) -> list[brute_force.Row]:
    return table(folder, "documents", "doc_id", "text")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _crc32(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def _encode_documents(
    folder: str, tokenizer_file: str
) -> Iterator[tuple[int, list[int]]]:
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{tokenizer_file}")
    for doc_id, text in sorted(read_documents(folder)):
        yield doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def exact_dedup(folder: str) -> Iterator[tuple]:
    groups = defaultdict(list)
    for doc_id, text in read_documents(folder):
        groups[brute_force.collapse_whitespace(text)].append(doc_id)
    for text, ids in groups.items():
        yield from (
            (member_id, min(ids), len(ids), member_id == min(ids), _sha256(text))
            for member_id in ids
        )


def url_filter(folder: str) -> Iterator[tuple]:
    for page_id, url in table(folder, "pages", "page_id", "url"):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (domain + prefix, action)
            for domain, prefix, action in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        yield page_id, host, path, *max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )


def simhash_dedup(folder: str) -> Iterator[tuple]:
    for doc_id, simhash, *rest in brute_force.near_copies(read_documents(folder)):
        yield doc_id, f"{simhash:016x}", *rest


def substring_dedup(folder: str) -> Iterator[tuple]:
    for (doc_id, text), remaining_words in brute_force.remove_duplicate_spans(
        read_documents(folder), 20
    ).items():
        n_words = len(brute_force.split_on_whitespace(text))
        yield doc_id, n_words, n_words - len(remaining_words), _sha256(
            " ".join(remaining_words)
        )


def decontamination(folder: str) -> Iterator[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in table(folder, "benchmark", "item_id", "text"):
        words = brute_force.extract_normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    for doc_id, text in read_documents(folder):
        n_words, (positions, item_ids) = len(
            brute_force.extract_normalized_words(text)
        ), brute_force.find_contamination(text, ngram_index)
        yield doc_id, n_words, len(positions), len(item_ids), _sha256(
            ",".join(sorted(item_ids))
        ), bool(positions)


def html_extraction(folder: str) -> Iterator[tuple]:
    """Yield each page's text. Assumes it is in a single ``article`` without inline markup, as in the test tables."""
    for page_id, url, page_html in table(folder, "pages", "page_id", "url", "html"):
        fragments = re.split(
            "<[^>]*>",
            (page_html or "").partition("<article>")[2].partition("</article>")[0],
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        yield page_id, url, text, len(text)


def sequence_packing(folder: str) -> Iterator[tuple]:
    """Yield each document's token chunks, without their sequence IDs and offsets."""
    for doc_id, token_ids in _encode_documents(folder, PACKING_TOKENIZER):
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            yield doc_id, chunk_index, start, len(
                chunk := token_ids[start : start + 2048]
            ), _crc32(chunk)


def token_files(folder: str) -> Iterator[tuple]:
    offset = 0
    for doc_id, token_ids in _encode_documents(folder, EXPORT_TOKENIZER):
        yield doc_id, offset, len(token_ids), _crc32(token_ids)
        offset += len(token_ids)


def license_scan(folder: str) -> Iterator[tuple]:
    """Yield license keyword matches only, without the labels and scores from longer templates."""
    for doc_id, text in read_documents(folder):
        words = brute_force.extract_normalized_words(text)
        matches = {
            i: name
            for i in range(len(words))
            for name, phrase in LICENSE_KEYWORDS.items()
            if words[i : i + len(phrase)] == phrase
        }
        labels = ",".join(sorted(set(matches.values())))
        yield doc_id, len(words), len(matches), min(matches, default=None), max(
            matches, default=None
        ), labels


# Query output columns that the reference implementations do not compute.
UNCHECKED_COLUMNS = {
    sequence_packing: ["sequence_id", "offset"],
    license_scan: ["labels", "score"],
}
DOCUMENT_QUERIES = [
    exact_dedup,
    simhash_dedup,
    substring_dedup,
    decontamination,
    token_files,
    *UNCHECKED_COLUMNS,
]
PAGE_QUERIES = [url_filter, html_extraction]
