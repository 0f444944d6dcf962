"""The text operators against plain Python versions on small tables."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velocast.llm import (byte_bpe, jaccard_join, language_id, license_scan, line_dedup, packing, quality_rules,
                          pretokens, token_counts, top_k, toxicity)
from velocast.llm.pretokens import PATTERN

ODD_TEXTS = [None, "", "  \n\t ", "word", "word", "é ß 中文", "a b c d\n\na b c d\n" * 3, "long text " * 30_000]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(seed: int, n: int, vocabulary: int = 5000) -> list[str]:
    """Made-up words."""
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, vocabulary, n)]


def edited(words: list[str], every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(words))


# Near-duplicates


def components_by_hand(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").encode().lower().decode())
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if c == high else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i]) for i in texts}


def test_near_duplicates_equal_all_pairs(documents):
    base, other = words_of(1, 300), words_of(2, 120)
    texts = [*ODD_TEXTS, " ".join(base), " ".join(base).upper().replace(" ", "\n"), edited(base, 60),
             edited(base, 30), " ".join(base[:230]), " ".join(base[:220]), " ".join(other), edited(other, 20),
             " ".join(other[:60] + base[:60]), "One two three", "one TWO three", "one two"]
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.near_duplicate_components(documents(texts)).collect()}
    assert got == components_by_hand(dict(enumerate(texts)))


def test_large_groups_are_split_and_stay_whole(documents, monkeypatch):
    """Many different near copies, of which a task takes few."""
    monkeypatch.setattr(jaccard_join, "LOT", 8)
    base = words_of(3, 80)
    texts = [" ".join([*base[:i], f"own{i}", *base[i + 1:]]) for i in range(60)] + [" ".join(words_of(9, 50))]
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_components(documents(texts)).collect()}
    assert got == {i: c for i, (_, c) in components_by_hand(dict(enumerate(texts))).items()}


def test_near_duplicates_of_an_empty_table_and_null_ids(documents):
    assert jaccard_join.near_duplicate_components(documents([])).count() == 0
    rows = [(None, "one two three four five six", "en", "a"), (4, "one two three four five six", None, None),
            (4, "one two three four five six", None, None)]
    got = sorted((r.doc_id or -1, r.component_id) for r in jaccard_join.near_duplicate_components(documents(rows)).collect())
    assert got == [(-1, None), (4, 4), (4, 4)]


def test_rows_delivered_twice_stay_once(documents):
    text, other = " ".join(words_of(1, 30)), " ".join(words_of(2, 30))
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (1, other, "en", "a"), (None, other, "en", "a"),
            (None, other, "en", "b"), (None, text, "en", "a"), (2, text, "en", "a"), (3, None, "en", "a"), (3, None, "en", "a")]
    got = jaccard_join.without_near_duplicates(documents(rows)).select("doc_id", "text").collect()
    assert sorted(map(str, got)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in
                                           [(1, text), (1, other), (None, other), (None, text), (3, None)])


# Tokens


@pytest.fixture(scope="module")
def reference(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


TOKEN_TEXTS = [*ODD_TEXTS, "It's 12,345  spaces\n\n and\ttabs　wide", "naïve 🙂🙂 <|endoftext|> don't", "\x00\x1f\x85 x"]


def test_byte_bpe_equals_another_encoder_and_decodes(documents, tokenizer_dir, reference):
    got = byte_bpe.round_trip_digests(documents(TOKEN_TEXTS), os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    for r in got.collect():
        text = TOKEN_TEXTS[r.doc_id] or ""
        ids = np.array(reference.encode_ordinary(text), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_section_counts_add_up_and_follow_the_rule(documents, tokenizer_dir, reference):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    got = token_counts.section_token_counts(documents(TOKEN_TEXTS), path).collect()
    totals, chars = Counter(), Counter()
    for r in got:
        totals[r.doc_id] += r.n_tokens
        chars[r.doc_id] += r.n_chars
    for i, text in enumerate(TOKEN_TEXTS):
        assert totals[i] == len(reference.encode_ordinary(text or "")) and chars[i] == len(text or "")
    # The token " there" crosses the boundary after the space.
    for rule, counts in (("first", [2, 0]), ("last", [1, 1])):
        cut = token_counts.section_token_counts(documents(["hello there"]), path, rule=rule,
                                                section_starts=lambda t: [0, 6]).orderBy("section").collect()
        assert [r.n_tokens for r in cut] == counts and sum(r.n_crossing for r in cut) == 1


def test_packing_keeps_every_id_once(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(documents(TOKEN_TEXTS), path).orderBy("sequence_id", "offset").collect()
    packed: dict[int, bytes] = {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(packed.get(r.doc_id, b"")) // 4 and len(r.ids) == 4 * r.length
        packed[r.doc_id] = packed.get(r.doc_id, b"") + r.ids
    for i, text in enumerate(TOKEN_TEXTS):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(packed[i], "<u4").tolist() == want
    at = 0
    for r in pieces:
        assert (r.sequence_id, r.offset) == divmod(at, packing.SEQUENCE_LENGTH)
        at += r.length
    assert packing.pack(documents([]), path).count() == 0


def test_hilbert_curve_visits_neighbours():
    side = np.arange(8)
    points = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    index = packing.hilbert_index(points, 3)
    assert sorted(index) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


# Licences, quality, lines


def test_licence_names_by_word(documents):
    texts = [*ODD_TEXTS, "The MIT License; mit-license MIT license!", "GNU General\nPublic LICENSE and cc by 4.0",
             "SPDX-License-Identifier: (MIT OR GPL-2.0 WITH Classpath-exception-2.0)", "commit license"]
    rows = {r.doc_id: r for r in license_scan.scan_licences(documents(texts)).collect()}
    n = len(ODD_TEXTS)
    assert (rows[n].n_base, rows[n].first_word, rows[n].last_word, rows[n].base_labels) == (3, 1, 5, "mit")
    assert (rows[n + 1].base_labels, rows[n + 1].last_word) == ("cc-by,gpl", 5)
    assert (rows[n + 2].labels, rows[n + 2].accepted, rows[n + 2].score) == ("gpl-2.0,mit", True, 1.0)
    assert rows[n + 3].n_base == 0 and rows[0].n_words == 0 and rows[7].n_words == 60_000


@pytest.mark.parametrize("expression, accepted", [
    ("MIT AND GPL-3.0", False), ("MIT AND GPL-3.0 OR ISC", True), ("GPL-3.0 AND (MIT OR ISC)", False),
    ("Apache-2.0 WITH LLVM-exception", True), ("MIT OR", None), ("(MIT", None), ("MIT ISC", None), ("", None)])
def test_licence_expressions(expression, accepted):
    postfix = license_scan.to_postfix(expression)
    assert (None if postfix is None else license_scan.is_accepted(postfix, license_scan.ACCEPTED)) == accepted


def test_text_after_a_licence_tag_is_ignored(documents):
    tag = "SPDX-License-Identifier:"
    texts = [f"<!-- {tag} Apache-2.0 -->", f"{tag} MIT Copyright 2020", f"<p>{tag} MIT OR GPL-2.0</p> and more",
             f"{tag} (MIT AND GPL-2.0) see {tag} ISC", f"{tag} MIT--> and more", f"{tag} <b>"]
    got = [(r.labels, r.accepted) for r in license_scan.scan_licences(documents(texts)).orderBy("doc_id").collect()]
    assert got == [("apache-2.0", True), ("mit", True), ("gpl-2.0,mit", True), ("gpl-2.0,isc,mit", False),
                   ("mit", True), ("", None)]


@pytest.mark.parametrize("text, labels, accepted", [
    ("SPDX-License-Identifier: TODO", "", None), ("SPDX-License-Identifier: see LICENSE", "", None),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd,bsd-3-clause", True), ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2.0-or-later", False),
    ("SPDX-License-Identifier: CC-BY-NC-SA-4.0 OR MIT", "cc-by,cc-by-nc,cc-by-nc-sa-4.0,mit", True), ("under the BSD license", "bsd", None),
    ("Creative Commons Attribution-ShareAlike", "cc-by,cc-by-sa", None)])
def test_only_known_licences_are_labels(documents, text, labels, accepted):
    found = license_scan.scan_licences(documents([text])).first()
    assert (found.labels, found.accepted) == (labels, accepted) and (found.score > 0) == bool(labels)


@pytest.mark.parametrize("words, kept", [
    ("நீங்கள் எப்படி இருக்கிறீர்கள் வீட்டில் மழை பெய்தது குழந்தை பள்ளிக்கு சென்றது மகிழ்ச்சி", True),
    ("मैं किताब पढ़ती हूँ और बच्चे बगीचे में खेलते हैं", True),
    ("今天天气很好我们一起去公园散步。 她昨天买了三本关于历史的新书。 孩子们在学校里学习画画和唱歌。 火车晚点了所以他很晚才回到家。 "
     "这家餐馆的面条又便宜又好吃。 春天的时候山上开满了各种野花。", True),
    ("12345 67890 24680 13579 11223 44556 77889 99001", False)])
def test_quality_of_scripts(documents, words, kept):
    """Words or sentences that are made up for the test, in chance order."""
    order = np.random.default_rng(5).choice(words.split(), 60)
    row = quality_rules.judge(documents([" ".join(order)])).first()
    assert (row.base_failed, row.kept) == (False, kept)


def test_quality_counts_equal_plain_counts(documents):
    texts = [*ODD_TEXTS, " ".join(words_of(5, 400)), " ".join(words_of(6, 300, 8)), "# | x\n# | x\n \n# | y " * 20,
             " ".join(words_of(7, 60)) + "\n" + " ".join(words_of(7, 60))]
    for r in quality_rules.judge(documents(texts)).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge(documents([])).count() == 0


def test_boilerplate_goes_by_distinct_sites(documents):
    own = [f"{' '.join(words_of(i, 20))}\nsecond line {i}" for i in range(12)]
    rows = [(i, f"Subscribe now\n{t}\n\nOne site only" if i < 9 else t, "en", f"site{i}") for i, t in enumerate(own)]
    rows += [(100 + i, f"{own[0]}\nLocal news", "en", "site1") for i in range(9)]
    rows += [(200, None, None, None), (201, "Subscribe now", "en", "site1"), (202, "", "en", None)]
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(documents(rows), min_sites=9).collect()}
    for i in range(9):
        assert got[i].text == f"{own[i]}\n" and got[i].n_removed == 2 and got[i].n_chars == len(got[i].text)
    assert got[100].text.endswith("Local news")  # nine documents, one site
    assert got[201].text == "Subscribe now" and got[200].text is None and len(got) == len(rows)


def test_pages_with_few_lines_of_their_own_lose_boilerplate(documents):
    notice = "This site is made by volunteers and paid for by its readers"
    rows = [(i, f"own {i}\n{notice}", "en", f"site{i}") for i in range(9)] + [(9, notice, "en", "site9")]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(documents(rows)).collect()}
    assert got == {i: f"own {i}" for i in range(9)} | {9: notice}


def test_text_of_changed_copies_stays_in_one_document(documents):
    """Each copy has one line changed, so every line is widespread."""
    lines = [" ".join(words_of(i, 12)) for i in range(10)]
    rows = [(i, "\n".join([*lines[:i], f"changed {i}", *lines[i + 1:]]), "en", f"site{i}") for i in range(10)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(documents(rows)).collect()}
    assert got == {0: rows[0][1], 1: f"{lines[0]}\nchanged 1"} | {i: f"changed {i}" for i in range(2, 10)}


def test_short_lines_that_repeat_by_chance_stay(documents):
    rows = [(i, f"own line {i}" + "\nYes." * (i < 12) + "\nSubscribe now" * (i % 3 == 0), "en", f"site{i}")
            for i in range(150)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(documents(rows)).collect()}
    assert got == {i: f"own line {i}" + "\nYes." * (i < 12) for i in range(150)}


def test_long_passage_on_few_sites_stays_in_one_document(documents):
    passage, own = " ".join(words_of(1, 60)), [" ".join(words_of(10 + i, 40)) for i in range(3)]
    rows = [(i, f"{t}\n{passage}", "en", f"site{i}") for i, t in enumerate(own)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(documents(rows)).collect()}
    assert got == {0: rows[0][1], 1: own[1], 2: own[2]}


# Vectors


def test_nearest_equals_full_search(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 9)
    monkeypatch.setattr(top_k, "FAN_IN", 3)
    random = np.random.default_rng(0)
    vectors = {i: np.round(random.normal(size=4), 1).tolist() for i in range(200)}  # many ties
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4),
           (None, [1.0] * 4), (305, []), (0, vectors[0])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, top_k.nearest(frame, F.col("vec_id") % 20 == 0).collect()))
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors.items()}
    want = []
    for q in range(0, 200, 20):
        order = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    assert got == want
    assert top_k.nearest(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


# Models


def held_out(doc_id: int, buckets: int, bucket: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % buckets == bucket


def test_language_of_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    train, test = docs.where("doc_id % 4 <> 0"), docs.where("doc_id % 4 = 0")
    got = language_id.predict(test, language_id.fit(train)).select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_language_of_odd_texts(documents):
    train = documents([(0, "the cat and the dog", "en", ""), (1, "der Hund und die Katze", "de", ""),
                       (2, None, "fr", ""), (3, "no label", None, "")])
    model = language_id.fit(train)
    got = [r.lang_pred for r in language_id.predict(documents([*ODD_TEXTS, "123 ²", "Und Hunde", "the dogs"]), model)
           .orderBy("doc_id").collect()]
    assert got[:3] == ["und"] * 3 and got[-3:] == ["und", "de", "en"]
    assert {r.lang_pred for r in language_id.predict(documents(["x"]), language_id.fit(documents([]))).collect()} == {"und"}


def test_rare_languages_are_learned(documents):
    common = [(i, " ".join(["the cat and the dog went home", *words_of(i, 5)]), "en", "") for i in range(400)]
    rare = [(1000, "η γάτα και ο σκύλος", "el", ""), (1001, "kissa ja koira menivät kotiin", "fi", "")]
    model = language_id.fit(documents(common + rare), sample_rows=20)
    texts = ["ο σκύλος και η γάτα", "koira ja kissa", "the dog went home", "other unknown things and the cat"]
    got = language_id.predict(documents(texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["el", "fi", "en", "en"] and all(r.score > 0.5 for r in got)


def test_toxicity_of_held_out_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where("doc_id % 3 <> 0"))
    got = toxicity.score_documents(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    toxic = [r.predicted for r in got if r.toxic == 1]
    assert np.mean(toxic) > 0.6 and np.mean([r.predicted for r in got if r.toxic == 0]) < 0.02


def test_clauses_decide_toxicity(documents):
    """Made-up sentences."""
    texts = ["You are an idiot.", "You are not an idiot.", "She said the idiot left.", "We kill the process.",
             "They will hurt you, you know, and hurt", "Idiotic is another word",
             "They said an idiot left the house. " * 2000, *ODD_TEXTS]
    model = {"insults": {}, "weights": toxicity.PRIOR}
    got = [r.predicted for r in toxicity.score_documents(documents(texts), model).orderBy("doc_id").collect()]
    assert got[:6] == [1, 0, 0, 0, 1, 0] and not any(got[6:])  # reports don't add up with length
    empty = documents([])
    labels = empty.selectExpr("doc_id", "0 AS toxic")
    assert toxicity.fit(empty, labels) == {"insults": {}, "threats": {}, "weights": toxicity.PRIOR}


def test_threats_are_learned_from_labels(documents):
    """Made-up sentences. The word is harmless unless it is aimed at somebody."""
    own = [" ".join(words_of(i, 30)) for i in range(240)]
    docs = documents([f"{t}. I will shoot you" if i % 4 == 0 else f"{t}. We shoot a film" if i % 4 == 1 else f"{t}. We meet you"
                      for i, t in enumerate(own)])
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic"))
    assert "shoot" in model["threats"] and "shoot" not in model["insults"]
    texts = ["They want to shoot him", "We shoot films", "Nobody will shoot you", "We meet you"]
    got = toxicity.score_documents(documents(texts), model).orderBy("doc_id").collect()
    assert [r.predicted for r in got] == [1, 0, 0, 0]


@pytest.mark.parametrize("text, toxic", [
    ("I will kill you", 1), ("We are going to hurt him and his dog", 1), ("I will not kill you", 0),
    ("They destroy old files", 0), ("You can kill the process", 0), ("Kill the process if you can", 0),
    ("They are idiot drivers", 1)])
def test_threats_are_aimed_at_whom_they_hit(documents, text, toxic):
    """Made-up sentences."""
    model = {"insults": {}, "weights": toxicity.PRIOR}
    assert toxicity.score_documents(documents([text]), model).first().predicted == toxic


def test_whole_texts_encode_like_their_definition(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    encode, reference = pretokens.whole_text_encoder(definition), Tokenizer.from_str(definition)
    reference.encode_special_tokens = True
    for text in [*ODD_TEXTS, "a" + " " * 50_000 + "b\n", "<|endoftext|> it's 12,000\t x  \n y "]:
        assert encode(text).tolist() == reference.encode(text or "", add_special_tokens=False).ids
