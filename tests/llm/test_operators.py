from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import additive, exact, mixing, near, notices, parts, passages, quality, quotes, repetition, substrings, suffixes, tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)


def collected(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def source_rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_mix_reaches_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i * i % 97), "abc"[i % 3] if i % 7 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.draw_copies(docs).select("document.source", "size", "source_size", "target", "copies").collect()
    sizes, taken = Counter(), Counter()
    for r in drawn:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    target = {r.source: r.target for r in drawn}
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, size in sizes.items():
        assert target[source] <= 2 * size + 1e-6
        assert abs(taken[source] - target[source]) <= 100
    again = mixing.draw_copies(docs.repartition(5))
    assert collected(mixing.draw_copies(docs), "document.doc_id", "copies") == collected(again, "document.doc_id", "copies")


def test_mix_of_odd_rows(docs, no_docs):
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.draw_copies(docs).count() == docs.count()
    assert mixing.mix_sources(no_docs).count() == 0


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.length(text).cast("string")])
def test_groups_of_equal_texts_survive_digest_collisions(docs, digest):
    want = Counter(re.sub(r"[\x20\x09-\x0D]+", " ", t) for _, t in source_rows(docs))
    got = {r.content: r.group_size for r in exact.copy_groups(docs, digest).collect()}
    assert got == want


def test_one_of_equal_texts_stays(docs, no_docs):
    found = exact.find_copies(docs).collect()
    assert len(found) == docs.count()
    groups = Counter(r.text_sha256 for r in found)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(dict.fromkeys(groups, 1))
    assert {r.keep_id for r in found if r.doc_id in (1, 2, 14)} == {1}
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact.find_copies(no_docs).count() == exact.drop_copies(no_docs).count() == 0


def test_repeated_windows_go(docs, no_docs, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 20_000)
    words = [(i, WORD.findall(t)) for i, t in source_rows(docs)]
    n = passages.WINDOW
    seen = Counter(tuple(w[k : k + n]) for _, w in words for k in range(len(w) - n + 1))
    want = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - n + 1) if seen[tuple(w[k : k + n])] > 1 for j in range(n)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert collected(passages.without_repeats(docs), "doc_id", "n_words", "n_removed", "text") == sorted(want, key=repr)
    assert passages.without_repeats(no_docs).count() == 0


def test_strings_that_stood_earlier_go(docs, no_docs, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 20_000)
    seen, want, n = set(), [], substrings.LENGTH
    for i, text in sorted(source_rows(docs), key=lambda r: (r[0] is None, r[0], r[1])):
        data, gone = text.encode(), set()
        for k in range(len(data) - n + 1):
            if data[k : k + n] in seen:
                gone.update(range(k, k + n))
            seen.add(data[k : k + n])
        spans = sum(k - 1 not in gone for k in gone)
        want.append((i, len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.without_earlier_strings(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert substrings.without_earlier_strings(no_docs).count() == 0


def test_suffix_order_matches_sorting():
    rng = random.Random(3)
    for _ in range(2000):
        kinds, text = rng.choice([1, 2, 5]), []
        for _ in range(rng.randint(1, 4)):
            text += [rng.randint(1, kinds) for _ in range(rng.randint(0, 9))] + [0]
        ends = [text.index(0, k) for k in range(len(text))]
        assert suffixes.suffix_order(text, kinds) == sorted(range(len(text)), key=lambda k: (text[k : ends[k] + 1], ends[k]))


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 9, (2, 400)) * rng.integers(0, 2, (2, 400))
    truth = np.minimum(*counts).sum() / np.maximum(*counts).sum()
    agree = []
    for trial in range(20):
        keys = rng.integers(0, 2**63, 400, dtype=np.uint64)
        a, b = (near.signatures(np.zeros((c > 0).sum(), np.int64), keys[c > 0], c[c > 0], 1) for c in counts)
        agree.append((a == b).mean())
    assert np.mean(agree) == pytest.approx(truth, abs=0.03)


def test_pairs_at_the_threshold_hardly_ever_miss_each_other():
    assert (1 - near.SIMILARITY**near.ROWS) ** near.BANDS < 0.00005


def test_near_copies_form_groups(docs, no_docs):
    groups = {}
    for r in near.find_near_copies(docs).collect():
        groups.setdefault(r.group_node, set()).add(r.doc_id)
    assert sorted(map(sorted, (g for g in groups.values() if len(g) > 1))) == [[1, 2, 3, 4, 14], [5, 6, 12], [10, 11]]
    kept = near.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert near.find_near_copies(no_docs).count() == 0


def test_repetition_counts(docs, no_docs):
    for r in repetition.repetition_rules(docs.select("doc_id", "text")).collect():
        text = r.text or ""
        words = WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k, t in enumerate(zip(words, words[1:], words[2:], strict=False)) if triples[t] > 1 for j in range(3)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (sum(lines.values()) - len(lines), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)
    assert repetition.repetition_rules(no_docs).count() == 0


def test_different_lines_of_one_hash_are_no_repeats():
    """Lines in which each half is the other's opposite get equal polynomial hashes modulo a power of two."""
    line, other = b"a", b"b"
    for _ in range(11):
        line, other = line + other, other + line
    text = b"\n".join([line, other, line, b"x"])
    found = repetition.measure(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert found["n_dup_lines"].tolist() == [1]


def test_notices_with_and_without_errors(docs, no_docs):
    found = {r.doc_id: r.notices for r in notices.scan_notices(docs).collect()}
    places = sorted((m.label, m.first_word, m.edits) for m in found[15])
    assert places == [("cc-by-nc", 10, 0), ("mit", 0, 1), ("mit", 5, 0)]
    assert not found[6] and not found[10]
    assert notices.scan_notices(no_docs).count() == 0


def labels_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [sorted({m.label for m in r.notices}) for r in notices.scan_notices(rows).orderBy("doc_id").collect()]


def test_each_notice_gets_its_own_licence_only(spark):
    texts = {
        "Released under the BSD license": ["bsd"],
        "Released under the GPL license": ["gpl"],
        "Licensed under the Apache License, version 1.1": [],
        "Under the terms of the GNU Lesser General Public License": ["lgpl"],
        "GNU Affero General Public License v3": ["agpl"],
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 licence": ["cc-by-sa"],
        "Mozilla Public License 1.1": [],
        "he came mit Lizenz, and cc by mail to gpl": [],
    }
    assert dict(zip(texts, labels_of(spark, list(texts)))) == texts


def test_headings_and_tags_name_licences(spark):
    texts = {
        "MIT License": "mit",
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: Apache-2.0": "apache-2",
        "GPL-3.0": "gpl",
        "LGPL-2.1-or-later": "lgpl",
        "BSD 3-Clause License": "bsd",
        "Mozilla Public License 2.0": "mpl-2",
        "Mozilla Public License, version 2.0": "mpl-2",
        "CC BY-SA 4.0": "cc-by-sa",
        "CC-BY-4.0": "cc-by",
        "CC BY-NC 4.0": "cc-by-nc",
    }
    assert dict(zip(texts, labels_of(spark, list(texts)))) == {t: [label] for t, label in texts.items()}


def test_short_notices_are_found_in_any_wording(spark):
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "Licensed under the MIT licence": "mit",
        "Use it by the terms of the MIT Lisence.": "mit",
        "Apache Licence v2.0": "apache-2",
        "Licensed under CC-BYNC 4.0": "cc-by-nc",
        "A Creative Commons Attribution-NonCommercial work": "cc-by-nc",
        "Creative Comons Attribution 4.0": "cc-by",
    }
    assert labels_of(spark, texts) == [[label] for label in texts.values()]


def test_tokens_decode_to_the_text(docs, no_docs):
    encoded = tokens.encode(docs, RANKS)
    for r in tokens.decode(encoded, RANKS).collect():
        assert bytes(r.decoded).decode() == (r.text or "")
    assert tokens.encode(no_docs, RANKS).count() == 0


def test_cut_texts_encode_as_whole_ones(monkeypatch):
    with open(RANKS, "rb") as f:
        encoding = tokens.encoder(f.read(), tokens.SPLIT_PATTERN)
    text = "It's 42 words,  with\n\n\n runs" + " " * 9000 + "x" + "\t" * 7000 + " end of it " * 400 + " " * 6000
    whole = encoding.encode_ordinary(text)
    monkeypatch.setattr(tokens, "CHUNK_CHARS", 50)
    assert list(tokens.encode_text(encoding, text)) == whole
    long_run = "a" + "\n" * 1_000_000 + "b"
    assert encoding.decode(tokens.encode_text(encoding, long_run).tolist()) == long_run


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = additive.fit(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert set(additive.fit(rows[:0], labels[:0]).score(rows)) == {0.5}


def test_quality_on_held_out_documents(spark, sf_mid):
    scored = quality.quality_scores_from_tables(spark, sf_mid).where("held_out")
    known = scored.join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in known) >= 0.95 * len(known)


def test_quality_of_odd_rows(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (7, 0), (None, 1), (3, None)], "doc_id long, quality int")
    model = quality.learn(docs, labels)
    assert quality.keep_good(docs, model).columns == docs.columns
    assert all(0 <= r.quality_score <= 1 for r in quality.score(docs, model, name="quality_score").collect())
    assert quality.keep_good(no_docs, model).count() == 0


def test_quotes_link_replies_and_go(spark):
    # Made-up messages of two threads in one conversation, the second answering out of order.
    rows = [
        (1, 0, "user", "Where is the file?\nI looked."),
        (1, 1, "user", "Another matter."),
        (1, 2, "assistant", "On Monday Ann wrote:\n> where  is the file?\nIn the folder."),
        (1, 3, "user", "> > Where is the file?\n> In the folder.\nThanks."),
        (1, 4, "user", "> never said\nHello."),
        (1, None, None, None),
        (None, 0, "user", "> x"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = quotes.link_quotations(messages).where("conv_id is not null and turn is not null").collect()
    assert [(r.thread, r.depth, r.turn, r.parent_turn) for r in got] == [
        (0, 0, 0, None), (0, 1, 2, 0), (0, 2, 3, 2), (1, 0, 1, None), (4, 0, 4, None)]
    assert [r.text for r in got][1:3] == ["In the folder.", "Thanks."]
    assert quotes.link_quotations(messages).count() == len(rows)
    assert quotes.link_quotations(messages.limit(0)).count() == 0


def test_lines_that_come_again_do_not_mislead_quotes(spark):
    # Made-up messages: one writer signs each of theirs with the same two lines.
    signed = "\nBest wishes\nAnn"
    rows = [
        (1, 0, "user", "First matter." + signed),
        (1, 1, "user", "Second matter." + signed),
        (1, 2, "user", "Third matter.\nIt is long." + signed),
        (1, 3, "user", "Fourth matter." + signed),
        (1, 4, "assistant", "> Third matter.\n> It is long.\n> Best wishes\n> Ann\nAll of it."),
        (1, 5, "assistant", "> Second matter.\n> Best wishes\n> Ann\nAll of it, too."),
        (1, 6, "assistant", "> Third matter.\n> Best wishes\n> Ann\nA part of it."),
        (1, 7, "user", "Thanks."),
        (1, 8, "user", "Thanks."),
        (1, 9, "assistant", "> Thanks.\nWelcome."),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.turn: r.parent_turn for r in quotes.link_quotations(messages).collect()}
    assert got == {0: None, 1: None, 2: None, 3: None, 4: 2, 5: 1, 6: 2, 7: None, 8: None, 9: 8}


def test_digest_is_of_the_normalised_text(docs):
    first = next(r for r in exact.find_copies(docs).collect() if r.doc_id == 12)
    assert first.text_sha256 == hashlib.sha256(b" ").hexdigest()
