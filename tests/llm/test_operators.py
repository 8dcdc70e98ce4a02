"""Each corpus operator against a brute-force version, an exact round trip or held-out rows.

All texts, addresses, numbers and keys here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm import (fingerprints, language, licenses, near_duplicates, neighbours, packing, personal_data,
                         sentencepiece_codec, sharding, shingles, toxicity)
from cadence.llm.components import components
from cadence.llm.queries import BYTE_LEVEL_FILE, model_bytes, token_ranks, vocabulary

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sal", "dor") for b in ("na", "lim", "po", "ris", "tek", "vu")]
ODD = [None, "", " ", "\n\t", "é", "a" * 5000, "🙂 🙂"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts, extra="score"):
    """Documents with a column whose name an operator also uses."""
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra} string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_personal_data_rules_and_secrets(spark):
    texts = [*ODD, "write to a.b+c@x-y.example.com, b@c.de_d@e.fr or x@y", "1.2.3.4.5.6.7.8 and 300.1.1.1 at 010.0.0.1",
             "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "tel +1 (555) 010-9999 or +1 5",
             *[f"{prose(i, 5)} password={hashlib.sha256(bytes([i])).hexdigest()[:18]} {prose(i, 5)}" for i in range(20)]]
    docs = frame(spark, texts, "spans")
    found = by_id(personal_data.find(docs, personal_data.fit(docs)))
    values = [[(s.kind, texts[i][s.start:s.end]) for s in found[i].spans] for i in range(len(texts))]
    assert values[:len(ODD)] == [[]] * len(ODD)
    at = len(ODD)
    assert values[at] == [("email", "a.b+c@x-y.example.com"), ("email", "b@c.de"), ("email", "_d@e.fr")]
    assert values[at + 1] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "010.0.0.1")]
    assert values[at + 2] == [("card", "4111 1111 1111 1111")]
    assert [k for k, _ in values[at + 3]] == ["phone"]
    assert [[k for k, _ in v] for v in values[at + 4:]] == [["secret"]] * 20


def test_personal_data_in_other_spellings(spark):
    wanted = {"tel (555) 010-9999 now": ["(555) 010-9999"], "mail ann (at) example (dot) com": ["ann (at) example (dot) com"],
              "host 2001:db8::1 up": ["2001:db8::1"], "4111111111111111 4111111111111111": ["4111111111111111"] * 2,
              "on 2024-01-15 at 12:34:56": [], "in 1990-1994, version 300.1.1.1": [], "ids 100 200 300 400": []}
    texts = [*wanted, "tel +1 (555) 010-9999"]
    docs = frame(spark, texts, "spans")
    found = by_id(personal_data.find(docs, personal_data.fit(docs)))
    assert {t: [t[s.start:s.end] for s in found[i].spans] for i, t in enumerate(wanted)} == wanted
    assert not any(s.base for i in range(len(wanted)) for s in found[i].spans)
    assert [(s.kind, s.base) for s in found[len(wanted)].spans] == [("phone", True)]


def test_redaction_replaces_spans(spark):
    docs = spark.createDataFrame([(0, "é mail a@b.com now")], "doc_id long, text string")
    found = personal_data.find(docs, personal_data.fit(docs))
    assert found.select(personal_data.redact(F.col("text"), F.col("spans"))).first()[0] == "é mail <email> now"


def luhn(digits):
    each = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in each) % 10 == 0


def fixed_rule_spans(text):
    """Emails, addresses, cards and phone numbers by their fixed rules, in plain Python."""
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 10 <= len(d) <= 15)}
    found = [(m.start(), order, kind, m.end()) for order, (kind, (rule, holds)) in enumerate(rules.items())
             for m in re.finditer(rule, text) if holds(m[0], re.sub("[^0-9]", "", m[0]))]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data_of_long_texts_equals_plain_rules(spark):
    """Logs with thousands of made-up addresses and numbers, longer than a block of the redaction."""
    pick = random.Random(5)
    parts = [lambda: f"host 10.{pick.randrange(300)}.2.{pick.randrange(300)} up", lambda: str(pick.randrange(10**16)),
             lambda: f"+1 555 {pick.randrange(10**7)}", lambda: f"é🙂 u{pick.randrange(99)}@mail.example.org", lambda: prose(1, 3),
             lambda: "4111 1111 1111 1111", lambda: "tel (555) 010-9999", lambda: "1.2.3.4@example.com"]
    texts = [None, ""] + [" ".join(pick.choice(parts)() for _ in range(n)) for n in (1, 2, 40, 900, 9000)]
    docs = frame(spark, texts, "spans")
    spans = personal_data.find(docs, personal_data.fit(docs))
    rows = by_id(spans.withColumn("clean", personal_data.redact(F.col("text"), F.col("spans"))))
    for i, text in enumerate(texts):
        found = rows[i].spans
        base = [(s.kind, s.start, s.end) for s in found if s.base]
        assert base == fixed_rule_spans(text or "")
        reach, clean = 0, []
        for s in found:
            if s.start >= reach:
                clean += [text[reach:s.start], f"<{s.kind}>"]
            reach = max(reach, s.end)
        assert rows[i].clean == (None if text is None else "".join(clean) + text[reach:])
        edge = 0  # the latest end of a fixed-rule span so far
        for s in found:
            assert s.base or s.start >= edge
            edge = max(edge, s.end) if s.base else edge


def edit_matches(a, b):
    """Longest common subsequence, cell by cell."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(new[-1], row[j + 1]))
        row = new
    return row[-1]


def test_banded_alignment_equals_full_table():
    rng = np.random.default_rng(1)
    for n in (1, 5, 40, 300, 700):
        for edits in (0, 1, n // 40, n // 15):
            a = rng.integers(0, max(2, n // 3), n).astype(np.uint64)
            b = a.tolist()
            for _ in range(edits):
                b.insert(int(rng.integers(0, len(b))), int(rng.integers(0, n)))
                b.pop(int(rng.integers(0, len(b))))
            b = np.array(b, np.uint64)
            matches = edit_matches(a.tolist(), b.tolist())
            wanted = matches / (len(a) + len(b) - matches)
            got = shingles.aligned_similarity(a, b, 0.8)
            assert got == pytest.approx(wanted) if wanted >= 0.8 else got < 0.8


def test_near_duplicates_join_edits_and_leave_others(spark):
    base = [prose(i, 300) for i in range(6)]

    def edited(text, seed):
        words = text.split()
        words[random.Random(seed).randrange(len(words))] = "changed"
        return " ".join(words)

    texts = [*base, *[edited(base[0], i) for i in range(8)], base[1], *ODD, None]
    found = by_id(near_duplicates.near_duplicates(frame(spark, texts, "class_id")))
    assert {found[i].class_id for i in (0, *range(6, 14))} == {0}
    assert found[14].class_id == 1 and len({found[i].class_id for i in range(6)}) == 6
    assert sum(r.is_first for r in found.values()) == len({r.class_id for r in found.values()})
    empty = frame(spark, ["x"], "class_id").limit(0)
    assert near_duplicates.near_duplicates(empty).count() == 0


def large_family(copies=2000, size=92):
    """Copies of one text with one or two words replaced, and which pairs of them share 0.8 of their shingles."""
    rng = random.Random(4)
    base = rng.choices([a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in "nlrst"], k=size)
    texts, changed = [], np.zeros((copies, size - 4))
    for i in range(copies):
        words = list(base)
        for _ in range(rng.choice((1, 1, 2))):
            new, at = f"new{rng.randrange(10**6)}", rng.randrange(size)
            words[at] = new
            changed[i, max(0, at - 4):at + 1] = 1
        texts.append(" ".join(words))
    shared = (1 - changed) @ (1 - changed).T
    return texts, shared / (2 * (size - 4) - shared) >= 0.8


def test_no_link_is_lost_in_a_large_family(spark):
    texts, alike = large_family()
    found = by_id(near_duplicates.near_duplicates(frame(spark, texts, "class_id")))
    classes = np.array([found[i].class_id for i in range(len(texts))])
    assert (alike & (classes[:, None] != classes)).sum() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def test_tokens_equal_sentencepiece_and_decode(spark):
    texts = [*ODD, " two  spaces ", "tab\tand\nline", "Grüße, niño! <s> ▁", prose(1, 50)]
    sentencepiece_codec.check_parity(model_bytes(), [t for t in texts if t])
    docs = frame(spark, texts, "tokens")
    coded = sentencepiece_codec.encode(docs, model_bytes())
    back = by_id(sentencepiece_codec.decode(coded.drop("text"), model_bytes()))
    assert all(back[i].text == (t or "") for i, t in enumerate(texts) if "▁" not in (t or ""))


def test_unigram_models_are_rebuilt():
    from sentencepiece import sentencepiece_model_pb2
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -2, 1), ("▁ba", -3, 1), ("na", -3.5, 1), ("b", -5, 1),
                               ("a", -4, 1), ("n", -5, 1), ("▁bana", -7, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.normalizer_spec.remove_extra_whitespaces = False
    sentencepiece_codec.check_parity(proto.SerializeToString(), ["bana ban", "nab  aa", "bananana"])


def test_toxicity_finds_the_sentence(spark):
    texts = [prose(i, 30) + ". " + ("you vile creature. " if i % 4 == 0 else "") + prose(i + 999, 30) for i in range(200)]
    labelled = spark.createDataFrame([(t, int(i % 4 == 0)) for i, t in enumerate(texts[:150])], "text string, toxic int")
    found = by_id(toxicity.assess(frame(spark, [*texts[150:], *ODD]), toxicity.fit(labelled)))
    for i, text in enumerate(texts[150:]):
        assert (found[i].score >= 0.5) == ("vile" in text)
        assert all("vile" in text[s.start:s.end] for s in found[i].offending)
    assert all(found[i].score < 0.5 for i in range(50, 50 + len(ODD)))


def test_toxicity_learns_from_labels_that_are_half_toxic(spark):
    texts = [prose(i, 30) + (". you vile creature." if i % 2 else ".") for i in range(100)]
    labelled = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts[:80])], "text string, toxic int")
    found = by_id(toxicity.assess(frame(spark, texts[80:]), toxicity.fit(labelled)))
    assert [found[i].score >= 0.5 for i in range(20)] == [False, True] * 10


def test_texts_go_to_groups_in_less_room_than_their_shingles():
    words = "the of and harbour winter letter über quiet river opened under seven lamps before morning came".split()
    texts = [" ".join(random.Random(i).choices(words, k=400)) for i in range(5)] + ["One", "a\ud800b c"]
    held = near_duplicates.packed(pd.Series(texts))
    for text, raw in zip(texts, held, strict=True):
        assert near_duplicates.packed_shingles(raw).tolist() == shingles.shingles(text).tolist()
    assert sum(map(len, held)) < sum(shingles.shingles(t).nbytes for t in texts) / 2


def test_fingerprints_estimate_shared_shingles(spark):
    texts = [*[prose(i, 200) for i in range(30)], prose(3, 200), *ODD]
    rows = by_id(fingerprints.edited_copies(frame(spark, texts)))
    assert len(rows) == len(texts) and rows[3].fingerprint == rows[30].fingerprint
    for i in range(29):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[i + 1][:half]
        a, b = (set(shingles.shingles(t).tolist()) for t in (texts[i], edited))
        assert abs(rows[i].near_edited - len(a & b) / len(a | b)) < 0.2
    assert rows[31].near_next == 1.0  # null and empty texts are alike


def test_next_rows_over_many_ranges(spark):
    """Also with columns of the names that the operator would use itself."""
    rows = [(i * 3 if i else None, prose(i, 1 + i % 40), i, i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key long, _place long").repartition(5)
    found = fingerprints.beside_next(docs, "doc_id", ["text"], bytes_per_task=2_000)
    assert found.columns == [*docs.columns, "next_text"]
    assert {r["_key"]: r.next_text for r in found.collect()} == {i: rows[(i + 1) % 300][1] for i in range(300)}
    assert fingerprints.edited_copies(docs.limit(0)).count() == 0


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    held = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = neighbours.nearest(held, held.where("id % 20 = 0")).collect()
    hits = 0
    for q in range(0, 600, 20):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        mine = {r.id: r.score for r in found if r.query_id == q}
        assert len(mine) == 10 and all(s == pytest.approx(distance[i]) for i, s in mine.items())
        hits += len(set(np.argsort(distance)[:10].tolist()) & mine.keys())
    assert hits >= 0.9 * 300
    assert neighbours.nearest(held.limit(0), held.limit(0)).count() == 0


def test_isolated_vectors_and_copies_find_all_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([np.repeat(rng.normal(size=(20, 8)), 20, axis=0), rng.normal(size=(200, 8)),
                              100 * rng.normal(size=(5, 8))])
    held = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = neighbours.nearest(held, held.where("id >= 590")).collect()
    for q in range(590, 605):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        distance[q] = np.inf
        mine = sorted(r.score for r in found if r.query_id == q)
        assert len(mine) == 10
        assert q < 600 or mine == pytest.approx(np.sort(distance)[:10])


def test_packing_keeps_every_token_and_character(spark):
    texts = [*ODD, *[prose(i, 40 * (i % 60)) for i in range(100)], prose(5, 9000), "🙂é\u4e2d" * 9000, "<|endoftext|>", " " * 200_000, "\n \n" * 9000 + "x"]
    sequences = packing.pack(frame(spark, texts, "tokens"), token_ranks()).collect()
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE))
    own.encode_special_tokens = True
    end = 50_256
    parts = {}
    for s in sequences:
        assert s.used == len(s.tokens) <= s.capacity and s.capacity in packing.CAPACITIES
        assert s.text == "".join(own.decode(run) + packing.END * closed for run, closed in runs(s.tokens, end))
        for p in s.pieces:
            parts.setdefault(p.doc_id, []).append((p.start, s.tokens[p.offset:p.offset + p.length]))
    assert {i: sum((t for _, t in sorted(p)), []) for i, p in parts.items()} == {
        i: [*own.encode(t or "", add_special_tokens=False).ids, end] for i, t in enumerate(texts)}
    assert packing.pack(frame(spark, texts).limit(0), token_ranks()).count() == 0


def test_packed_sequences_leave_a_task_a_few_at_a_time():
    ids = np.zeros(packing.CAPACITIES[-1], np.int32)
    docs = [(i, ids, "") for i in range(2 * packing.SEQUENCES_AT_ONCE + 1)]
    sizes = [(len(f), f["sequence_id"].iloc[0]) for f in packing._sequences(docs, 5, packing.CAPACITIES, [b"a"], np.ones(1, bool))]
    n = packing.SEQUENCES_AT_ONCE
    assert sizes == [(n, 5), (n, 5 + n), (1, 5 + 2 * n)]


def runs(tokens, end):
    """Stretches of tokens up to each end id, and whether one closes them."""
    held = []
    for t in tokens:
        if t == end:
            yield held, True
            held = []
        else:
            held.append(t)
    yield held, False


def plain_fill(lengths, room):
    """What pieces, longest first, put into ``room`` one by one."""
    left = room
    for n in lengths:
        left -= n if n <= left else 0
    return room - left


def test_best_fit_opens_the_cheapest_capacity():
    rng = np.random.default_rng(7)
    for lengths in (rng.integers(1, 16_385, 400), rng.integers(1, 300, 3000), np.full(90, 2_100), np.full(50, 5_000),
                    np.minimum(16_384, rng.lognormal(6, 1.5, 2000).astype(int) + 1), np.array([], np.int64)):
        falling = sorted(lengths.tolist(), reverse=True)
        for room in (1, 299, 4_096, 16_384):
            assert packing._Ahead(falling).fill(3, room) == plain_fill(falling[3:], room)
        bins, sizes = packing.best_fit(lengths)
        used = np.bincount(bins, lengths, len(sizes)) if len(lengths) else np.array([])
        assert all(c == min(x for x in packing.CAPACITIES if x >= u) for u, c in zip(used, sizes, strict=True))
        total = sum(map(packing.default_cost, sizes.tolist()))
        _, single = packing.best_fit(lengths, packing.CAPACITIES[-1:])
        assert total <= sum(map(packing.default_cost, single.tolist()))
    # Seven pieces fill the largest capacity best; the last six are cheapest in threes.
    assert sorted(packing.best_fit(np.full(90, 2_100))[1].tolist()) == [8_192] * 2 + [16_384] * 12


def test_shards_balance_bytes_and_number_rows(spark):
    rows = [(i, (i * 7919) % 5000 if i % 3 else 42, 1 + i % 50) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, key long, size long")
    placed = sharding.shard(df, F.col("key"), F.col("size"), 4, rows_per_task=300).collect()
    assert len(placed) == 4000
    for s in range(4):
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))
    even = sharding.shard(df.withColumn("key", F.xxhash64("id")), F.col("key"), F.col("size"), 4)
    totals = [r[0] for r in even.groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert max(totals) - min(totals) <= 0.05 * sum(totals) / 4
    assert sharding.shard(df.limit(0), F.col("key"), F.col("size"), 4).count() == 0


def test_license_notices_exact_and_misspelt(spark):
    texts = [*ODD, "Released UNDER the MIT-License!", "the apache licence, version 2.0", "Licensed under CC BY-NC 4.0. cc by nc",
             "under the admit license", prose(2, 100)]
    found = by_id(licenses.scan(frame(spark, texts)))
    at = len(ODD)
    assert (found[at].base_labels, found[at].first_word, found[at].n_words) == (["mit"], 1, 5)
    assert found[at + 1].base_labels == [] and found[at + 1].labels == ["apache-2"]
    assert (found[at + 2].n_base, found[at + 2].first_word, found[at + 2].last_word) == (2, 2, 7)
    assert found[at + 2].labels == ["cc-by-nc"] and found[at + 4].labels == []
    assert all(found[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()))
               for i, t in enumerate(texts))


def total_over_splits(word, chances):
    """Probability of a word over all its segmentations, by recursion."""
    return 1.0 if not word else sum(chances.get(word[:k], 0.0) * total_over_splits(word[k:], chances)
                                    for k in range(1, len(word) + 1))


def test_forward_algorithm_sums_all_segmentations():
    pieces = language.Pieces.of(["a", "b", "ab", "ba", "aba"])
    chances = np.vstack([np.linspace(0.1, 0.3, len(pieces.hashes) + 1)[:, None], [[0.0]]])
    model = language.LanguageModel(["x"], pieces, chances, np.zeros(1), np.ones(1))
    known = {p: chances[pieces.lattice([p])[len(p) - 1][0, 0], 0] for p in ("a", "b", "ab", "ba", "aba")}
    for word in ("a", "abab", "babaab"):
        assert model.word_scores([word])[0, 0] == pytest.approx(np.log(total_over_splits(word, known)))


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    held = F.pmod(F.col("doc_id"), F.lit(3)) == 0
    found = language.identify(docs.where(held), language.fit(docs.where(~held), vocabulary()))
    assert found.where("lang != lang_pred").count() <= 0.03 * found.count()
    odd = by_id(language.identify(frame(spark, [None, "", "12 !"]), language.fit(docs, vocabulary())))
    assert {r.lang_pred for r in odd.values()} == {"und"}


def test_texts_in_languages_not_learned_are_strange(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").dropna(subset=["lang"])
    found = language.identify(docs, language.fit(docs.where("lang != 'fr'"), vocabulary()))
    strange = F.col("strangeness") >= language.FOREIGN
    french = found.where("lang = 'fr' and length(text) > 200")
    assert french.where(strange).count() >= 0.9 * french.count() > 0
    assert found.where("lang != 'fr'").where(strange).count() == 0


def test_words_that_tell_licences_apart_must_be_right(spark):
    wanted = {"Licensed under CC BY 4.0": ["cc-by"], "licensed under cc by nd 4.0": ["cc-by-nd"],
              "apache license version 1.1": ["apache-1"], "released under the MPL license": ["mpl"],
              "under the admit license": [], "under the isc license": [], "licenced under cc by nc": ["cc-by-nc"],
              "aparche license version 2": ["apache-2"], "undr the mit license": ["mit"]}
    found = by_id(licenses.scan(frame(spark, list(wanted))))
    assert {t: found[i].labels for i, t in enumerate(wanted)} == wanted


def test_only_letters_tell_a_language():
    assert language.letters_of("½ ² 12 _") == [] and language.letters_of("a½b été") == ["a", "b", "été"]
    pieces = language.Pieces.of(vocabulary())
    assert pieces.longest > 10 and len(pieces.hashes) > 20_000


def test_isolated_and_tied_neighbours_are_found(spark):
    rng = np.random.default_rng(9)
    rows = [(i, (rng.normal(size=8) * 0.01 + (i % 5)).tolist()) for i in range(300)]
    rows += [(1000 + i, [1.0] * 8) for i in range(15)] + [(2000, [900.0] * 8)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = neighbours.nearest(vectors, vectors.where("id in (3, 1000, 2000)")).collect()
    ids, held = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for query in (3, 1000, 2000):
        distance = np.sqrt(((held - held[ids == query][0]) ** 2).sum(1))
        distance[ids == query] = np.inf
        wanted = ids[np.lexsort((ids, distance))][:10].tolist()
        assert [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == wanted
