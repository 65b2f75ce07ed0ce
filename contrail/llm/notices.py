"""Find short licence notices in texts, also with a few typing errors.

A text is reduced to its lower-cased words with single spaces. A notice that may have ``k`` edits is
split into ``k + 1`` pieces: whatever the edits, one piece stands there unchanged. The
pieces are found by plain search, and only around them does the regex library match the notice
with at most ``k`` edits, which gives the span and the number of edits. The edits belong to the words
around a licence's name and version; these themselves must stand there unchanged or nearly so.

Defined results: a NULL text is empty and has no notice. Overlapping finds of a label count
once: the exact phrase, else the one with fewest edits, else the longest notice. Other columns play no
part; equal rows get equal results.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from contrail.llm.blocks import blocks
from contrail.llm.frames import add_columns
from contrail.sources.tables import read_table

# (label, words), counted at every place where they stand unchanged.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# (label, parts of the notice with the edits allowed in each, edits allowed in all). The parts that tell
# licences apart allow few or none: with three edits "mit" is "bsd".
NOTICES = [
    ("mit", (("released under the", 3), ("mit", 0), ("license", 2)), 3),
    ("mit", (("under the", 2), ("mit", 0), ("license", 2)), 3),
    ("mit", (("the", 1), ("mit", 0), ("license", 2)), 2),
    ("mit", (("permission is hereby granted free of charge to any person obtaining a copy", 5),), 5),
    ("apache-2", (("licensed under the", 4), ("apache", 2), ("license version", 4), ("2", 0)), 4),
    ("apache-2", (("apache", 1), ("license version", 3), ("2", 0)), 3),
    ("apache-2", (("apache", 0), ("license", 2), ("2", 0)), 2),
    ("apache-2", (("apache", 0), ("license", 2), ("v2", 0)), 2),
    ("bsd", (("redistribution and use in source and binary forms with or without modification", 5),), 5),
    ("gpl", (("under the terms of the", 4), ("gnu", 2), ("general public license", 4)), 4),
    ("gpl", (("gnu", 1), ("general public license", 4)), 4),
    ("cc-by-nc", (("cc", 0), ("by", 1), ("nc", 0)), 2),
    ("cc-by-nc", (("creative commons", 3), ("attribution", 2), ("noncommercial", 3)), 4),
    ("cc-by", (("creative commons", 3), ("attribution", 2)), 4),
    ("cc-by", (("licensed under a creative commons attribution", 4),), 4),
    ("cc-by-sa", (("creative commons", 3), ("attribution", 2), ("sharealike", 2)), 4),
    ("cc-by-nd", (("creative commons", 3), ("attribution", 2), ("noderivatives", 3)), 4),
    ("lgpl", (("gnu", 1), ("lesser", 1), ("general public license", 4)), 4),
    ("lgpl", (("gnu", 1), ("library", 1), ("general public license", 4)), 4),
    ("agpl", (("gnu", 1), ("affero", 1), ("general public license", 4)), 4),
    ("mpl-2", (("mozilla public license", 3), ("2", 0)), 3),
    ("mpl-2", (("mozilla public license version", 3), ("2", 0)), 3),
    ("mit", (("mit", 0), ("license", 1)), 1),
    ("bsd", (("bsd", 0), ("license", 1)), 1),
    ("gpl", (("gpl", 0), ("license", 1)), 1),
    ("all-rights-reserved", (("all rights reserved", 2),), 2),
]
# Short names of licences, as headings, tags and package files give them. An edit would make another name of them.
SHORT_NAMES = {
    "agpl": ["agpl", "agplv3"],
    "apache-2": ["license identifier apache 2"],
    "bsd": ["bsd 2 clause", "bsd 3 clause"],
    "cc-by": ["cc by 2", "cc by 3", "cc by 4"],
    "cc-by-nd": ["cc by nd"],
    "cc-by-sa": ["cc by sa"],
    "gpl": ["gpl 2", "gpl 3", "gpl v2", "gpl v3", "gplv2", "gplv3"],
    "lgpl": ["lgpl", "lgplv2", "lgplv3"],
    "mit": ["license identifier mit"],
    "mpl-2": ["mpl 2"],
}
NOTICES += [(label, ((name, 0),), 0) for label, names in SHORT_NAMES.items() for name in names]
# What follows a notice of another licence that begins with the same words.
OTHERWISE = {"cc-by": b" ?(?:non ?comm|share ?alike|no ?deriv)"}

# Letters in lower case, digits and non-ASCII bytes stay; everything else separates words.
_FOLD = np.full(256, 32, np.uint8)
for _b in range(256):
    if 48 <= _b <= 57 or 97 <= _b <= 122 or _b >= 128:
        _FOLD[_b] = _b
    elif 65 <= _b <= 90:
        _FOLD[_b] = _b + 32

MATCHES = ArrayType(
    StructType(
        [
            StructField("label", StringType()),
            StructField("first_word", LongType()),
            StructField("last_word", LongType()),
            StructField("edits", LongType()),
            StructField("length", LongType()),
        ]
    )
)
_MATCH = pa.struct([("label", pa.string()), *((n, pa.int64()) for n in ("first_word", "last_word", "edits", "length"))])


def seeds(words: str, edits: int) -> list[tuple[int, bytes]]:
    """``words`` in ``edits + 1`` pieces of about equal length, each with its position."""
    text = words.encode()
    cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@cache
def _searched(label: str, parts: tuple, edits: int) -> tuple[regex.Pattern, list[tuple[int, bytes]], list[list[bytes]]]:
    """The pattern of a notice, the pieces to search for, and for each part the pieces of which one must be near."""
    # An edit may put in neither a digit, which would change a version, nor a line break.
    loose = [b"(?:%s){e<=%d:[^0-9\n]}" % (words.encode(), few) if few else words.encode() for words, few in parts]
    unless = b"(?!%s)" % OTHERWISE[label] if label in OTHERWISE else b""
    pattern = regex.compile(b"(?b)(?<= )" + b"(?: ){d<=1}".join(loose) + b"(?= )" + unless)
    whole = " ".join(words for words, _ in parts)
    names = [words for words, few in parts if not few and len(words) > 2]
    pieces = [(whole.index(names[0]), names[0].encode())] if names else seeds(whole, edits)
    return pattern, pieces, [[piece for _, piece in seeds(*part)] for part in parts]


def _places(folded: bytes, piece: bytes):
    at = folded.find(piece)
    while at >= 0:
        yield at
        at = folded.find(piece, at + 1)


def find_phrase(folded: bytes, words: str) -> list[tuple[int, int]]:
    """Start and end of each place of a phrase in folded text (words between single spaces)."""
    return [(at + 1, at + 1 + len(words)) for at in _places(folded, b" " + words.encode() + b" ")]


def find_notice(folded: bytes, label: str, parts: tuple, edits: int) -> set[tuple[int, int, int]]:
    """Edits, start and end of the places of a notice in folded text; they may overlap."""
    pattern, pieces, needed = _searched(label, parts, edits)
    length = sum(len(words) + 1 for words, _ in parts) - 1
    found = set()
    for offset, piece in pieces:
        for at in _places(folded, piece):
            start, stop = max(0, at - offset - edits - 1), at - offset + length + edits + 1
            near = folded[start:stop]
            if all(any(p in near for p in some) for some in needed):
                # What follows is looked at too, so the end of the search lies behind it.
                hit = pattern.search(folded, start, stop + 16 if label in OTHERWISE else stop)
                if hit and sum(hit.fuzzy_counts) <= edits:
                    found.add((sum(hit.fuzzy_counts), *hit.span()))
    return found


def find_all(folded: bytes) -> list[tuple[str, int, int, int, int]]:
    """Label, start, end, edits and length of every find; of finds of a label that overlap, the best one."""
    best = [(label, start, end, 0, 0) for label, words in PHRASES for start, end in find_phrase(folded, words)]
    taken: dict[str, list[tuple[int, int]]] = {}
    for label, start, end, _, _ in best:
        insort(taken.setdefault(label, []), (start, end))
    finds = []
    for label, parts, edits in NOTICES:
        length = sum(len(words) + 1 for words, _ in parts) - 1
        finds += [(count, -length, start, end, label) for count, start, end in find_notice(folded, label, parts, edits)]
    for count, length, start, end, label in sorted(finds):
        spans = taken.setdefault(label, [])
        after = bisect_left(spans, (start, end))
        if (after == 0 or spans[after - 1][1] <= start) and (after == len(spans) or spans[after][0] >= end):
            spans.insert(after, (start, end))
            best.append((label, start, end, count, -length))
    return best


def scan(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[dict]]]:
    """Words of each document of a block, and its notices."""
    documents = len(offsets) - 1
    # Documents end in a line break, which no notice holds, with a space on either side of it.
    folded = np.insert(_FOLD[data], np.repeat(offsets[1:], 3), np.tile(np.frombuffer(b" \n ", np.uint8), documents))
    folded = np.concatenate([np.frombuffer(b" ", np.uint8), folded])
    space = folded == 32
    folded = folded[~(space & np.concatenate([[False], space[:-1]]))]
    ends = np.flatnonzero(folded == 10)
    starts = np.flatnonzero((folded[:-1] == 32) & (folded[1:] > 32)) + 1
    owner = np.searchsorted(ends, starts)
    words = np.bincount(owner, minlength=documents)
    first = np.concatenate([[0], np.cumsum(words)])

    found: list[list[dict]] = [[] for _ in range(documents)]
    text = folded.tobytes()
    for label, start, end, edits, length in find_all(text):
        document = int(np.searchsorted(ends, start))
        a, b = np.searchsorted(starts, [start, end - 1], "right") - 1 - first[document]
        found[document].append(
            {"label": label, "first_word": max(0, int(a)), "last_word": int(b), "edits": edits, "length": length}
        )
    return words, found


def _derive(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    counts, matches = [], []
    for _, data, offsets in blocks(batch.column(batch.schema.get_field_index("text"))):
        words, found = scan(data, offsets)
        counts.extend(words.tolist())
        matches.extend(found)
    return {"n_words": pa.array(counts, pa.int64()), "notices": pa.array(matches, pa.list_(_MATCH))}


def scan_notices(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``n_words`` and ``notices``: label, first and last word, edits and length of each find.

    An exact phrase has length 0; a notice matched with errors has its own length in characters.
    """
    return add_columns(documents, _derive, [StructField("n_words", LongType()), StructField("notices", MATCHES)], keep)


def notice_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    The score is 1 for an exact phrase, else the best share of unchanged characters, else 0.
    """
    scanned = scan_notices(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep=["doc_id"])
    exact = F.filter("notices", lambda m: m["length"] == 0)

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")

    likeness = F.transform("notices", lambda m: F.when(m["length"] == 0, 1.0).otherwise(1 - m["edits"] / m["length"]))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda m: m["first_word"])).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )
