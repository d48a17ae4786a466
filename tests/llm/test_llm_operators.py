"""Each text operator against a brute-force version, on small invented rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    bpe,
    decontamination,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    repeats,
    secrets,
    token_counts,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, row string, id bigint"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def prose(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def frame(spark, texts, ids=None):
    """Documents with columns whose names an operator might use itself."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        [(i, t, "en", None, None if t is None else len(t), "k", "r", 1) for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


ODD = [None, "", " \n ", "a", "É ß x\x1cy z", "one two one two one two\none two\n\none two", "x " * 3000]


def test_quality_statistics(spark):
    texts = [*ODD, "a b c a b c a b", "# * a$\n# * a$\nb|c"]
    got = quality_rules.judge_quality(frame(spark, texts)).collect()
    for row in got:
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words, q.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert q.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert len(got) == len(texts) and got[0].key == "k"


def test_trigram_queries_are_necessary_conditions():
    # Made-up credentials, only for this test.
    samples = {"assign": "API_KEY = abcdef123", "access": "AKIA" + "B2" * 10, "github": "ghp_" + "a1" * 20,
               "slack": "xoxb-1234567890ab", "pem": "-----BEGIN RSA PRIVATE KEY-----"}
    for rule in [*secrets.BASE_RULES, *secrets.EXTRA_RULES]:
        if rule.kind in samples:
            assert re.search(rule.pattern, samples[rule.kind])
            assert all(any(all(g in samples[rule.kind].lower() for g in s) for s in clause)
                       for clause in secrets.trigram_query(rule.pattern))
    assert secrets.trigram_query(r"[0-9a-f]{24,}") == []


def test_secrets_and_redaction(spark):
    # Made-up credentials, only for this test.
    texts = [*ODD, "é password: hunter22 x", "token=token: abcdef", "secret=abc passwd='longer_one'",
             "AKIA" + "Z9" * 8 + " api_key=" + "0a" * 14, "f" * 23 + " " + "e" * 24, "password: hunter22"]
    rows = secrets.find_secrets(frame(spark, texts)).withColumn("clean", secrets.redact(F.col("text"), F.col("secrets")))
    got = rows.collect()
    assert len(got) == len(texts)
    for row in got:
        text, expected = row.text or "", []
        for order, rule in enumerate(secrets.BASE_RULES):
            expected += [(m.start(), order, rule.kind, m.end()) for m in re.finditer(rule.pattern, text)
                         if len(m[rule.group]) >= rule.least]
        assert [tuple(s) for s in row.secrets] == sorted(expected)
        clean, end = "", 0
        for start, _, _, stop in sorted(expected):
            clean += (text[end:start] + "[secret]") if start >= end else ""
            end = max(end, stop)
        assert (row.clean or "") == clean + text[end:]


def test_token_counts_of_every_prefix(spark, tokenizers):
    model_file = os.path.join(tokenizers, "piece_bpe_32k.model")
    counter = token_counts.prefix_counter(model_file)
    texts = [*ODD, "\n", "\n\n a", "  two  spaces ", "a\n  b", "<s> x", "▁a▁ b", "tab\there\r\n"]
    got = frame(spark, texts).select("text", token_counts.prefix_counts(F.col("text"), model_file).alias("p"))
    for row in got.withColumn("cut", token_counts.fitting_prefix(F.col("p"), 3)).collect():
        text = row.text or ""
        assert row.p.n_tokens == len(counter.model.encode(text))
        for end, count in list(zip(row.p.ends, row.p.counts))[:50]:
            assert len(counter.model.encode(text[:end])) == count
        assert len(counter.model.encode(text[:row.cut])) <= 3


def test_bpe_round_trip(spark, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, "a<|endoftext|>b", "DON'T stop 123", "日本語 é ΑΣ"]
    encoded = frame(spark, texts).select("text", bpe.encode(F.col("text"), path).alias("ids"))
    for row in encoded.select("text", "ids", bpe.decode(F.col("ids"), path).alias("decoded")).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_benchmark_search(spark):
    rng = random.Random(3)
    items = [" ".join(prose(rng, n)) for n in (30, 12, 4, 0)] + [None]
    known = [i.split() if i else [] for i in items]
    texts = [*ODD, items[0].upper(), "x " + " ".join(known[0][5:16]) + ", y", " ".join(known[2]) + " " + " ".join(known[1]),
             " ".join(known[0][:9]), " ".join([*known[2], *known[2]]), " ".join(known[1] * 2)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    phrases = {}
    for i, words in enumerate(known):
        for k in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[k:k + 10]), set()).add(str(i))
    for row in decontamination.find_benchmark_text(frame(spark, texts), benchmark).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower() if (row.text or "").isascii() else row.text)
        hit, owners = set(), set()
        for phrase, ids in phrases.items():
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    owners |= ids
        found = row.benchmark
        assert {i for s in found.spans for i in range(s.start, s.end)} == hit
        assert found.items == sorted(owners)


def test_benchmark_text_is_searched_once_per_document(spark, tmp_path):
    spark.createDataFrame([("q1", "one two three")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    cut = decontamination.cut_benchmark_text(spark, frame(spark, ["a one two three b", "One, two, three!", "four", None]), str(tmp_path))
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [(r.doc_id, r.text) for r in cut.orderBy("doc_id").collect()] == [(0, "a \n b"), (2, "four"), (3, None)]


def test_repeated_spans(spark):
    rng = random.Random(5)
    shared, text = prose(rng, 120), prose(rng, 200)
    changed = [*text[:90], "new", *text[91:]]
    texts = [*ODD, *[" ".join(w) for w in (
        text, shared + text[:20], text[:30] + shared, changed, text, shared[10:70] + ["end"], ["a"] * 300, ["a"] * 60)]]
    ids = [*range(len(texts) - 1), None]
    rows = repeats.remove_repeats(frame(spark, texts, ids)).collect()
    first = {}
    for i, t in zip(ids, texts):
        words = WORD.findall(t or "")
        for k in range(len(words) - 49):
            if i is not None:
                first.setdefault(tuple(words[k:k + 50]), i)
    assert len(rows) == len(texts)
    for row in rows:
        words, gone = WORD.findall(row.text or ""), set()
        for k in range(len(words) - 49):
            if row.doc_id is not None and first[tuple(words[k:k + 50])] < row.doc_id:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (row.deduplicated.n_removed, row.deduplicated.kept) == (len(gone), kept)


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups(spark, words, percent):
    rng = random.Random(7)
    texts = [*ODD, "A B c", "a b C"]
    for size in (8, 20, 60, 61, 130, 400):
        base = prose(rng, size)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 12)):
                copy[rng.randrange(size)] = "new" + str(rng.randrange(99))
            texts.append(" ".join(copy[rng.randrange(3):]))
    ids = [*range(len(texts))]
    texts, ids = [*texts, texts[-1], "a b c"], [*ids, ids[-1], None]
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower() if (t or "").isascii() else t)
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = {i: i for i in ids if i is not None}
    changed = True
    links = [(i, j) for a, i in enumerate(ids) for b, j in enumerate(ids[:a]) if i is not None and j is not None and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    rows = near_duplicates.near_duplicate_groups(frame(spark, texts, ids), words, percent).collect()
    assert len(rows) == len(texts) and len(links) > 50
    assert {(r.id, r.size, r.group) for r in rows} == {(i, len(s), group.get(i)) for i, s in zip(ids, sets)}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(prose(random.Random(1), 80))
    documents = frame(spark, [text, text, None, None, "other words here", text], [3, 2, 4, 5, 6, 2])
    kept = near_duplicates.keep_one_of_each_group(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]


def test_personal_data():
    # Made-up addresses and numbers, only for this test.
    shapes = {"": [-3.0] * 4 + [-0.4], "name": [-1.2, -8.0, -8.0, -8.0, -0.4]}
    text = "call +1 (456) 555-2186 or 456-555-2186; jo.smith77@x.org, so jo.smith77; order 98765432101"
    found = {(personal_data.KINDS[k], text[a:b], known) for k, a, b, known in personal_data.personal_spans(text, shapes)}
    assert found == {("phone", "+1 (456) 555-2186", True), ("phone", "456-555-2186", False),
                     ("email", "jo.smith77@x.org", True), ("email", "jo.smith77", False)}
    assert personal_data.personal_spans("", shapes) == []
    for text in ["a@b.co_x@d.com", "@b.c a@@b.c z@w.v@u.t", "1.2.3.4.5.6.7.8 0001.2.3.004", "256.1.1.1", "1" * 50_000, "a" * 50_000]:
        expected = [m.span() for m in re.finditer(r"[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)+", text)] if "@" in text else []
        assert [s[1:] for s in personal_data.pattern_spans(text) if s[0] == 0] == expected


def test_user_names_return_without_their_address():
    # Made-up names, only for this test.
    shapes = {"": [-3.0] * 4 + [-0.4], "name": [-1.2, -8.0, -8.0, -8.0, -0.4]}
    later = lambda text: {text[a:b] for _, a, b, known in personal_data.personal_spans(text, shapes) if not known}
    assert later("annalopez@site.org or annalopez.") == {"annalopez"}
    assert later("bob42@site.org, Bob42 and info@site.org for info; annalopezz") == {"Bob42"}
    assert later("order 4565552186 and 4565552186") == set() == later("")


def test_personal_data_takes_time_in_proportion_to_the_text():
    import time

    shapes = {"": [-3.0] * 4 + [-0.4], "name": [-1.2, -8.0, -8.0, -8.0, -0.4]}
    # Made-up addresses and numbers, only for this test.
    text = lambda n: " ".join(f"user{i}x@site.org user{i}x +1 456 555 {i:04d}," for i in range(n)) + " " + "a" * 9 * n + "@b.c " + "a." * 9 * n

    def seconds(n):
        start = time.process_time()
        personal_data.personal_spans(text(n), shapes)
        return time.process_time() - start

    seconds(100)
    assert seconds(8000) < 8 * seconds(2000) + 0.2


def _labelled(spark, tmp_path, texts, labels, column):
    root = str(tmp_path)
    frame(spark, texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{root}/documents.parquet")
    other = "toxic" if column == "quality" else "quality"
    spark.createDataFrame([(i, x, 0) for i, x in enumerate(labels)], f"doc_id bigint, {column} int, {other} int").write.parquet(
        f"{root}/labels.parquet")
    return root


def test_quality_model_on_held_out_texts(spark, tmp_path):
    rng = random.Random(11)
    labels = [int(rng.random() < 0.7) for _ in range(400)]
    texts = [" ".join(w + ("" if good else "%%%") for w in prose(rng, rng.randrange(60, 150))) for good in labels]
    rows = quality_model.quality_scores(spark, _labelled(spark, tmp_path, [*texts, None, ""], labels, "quality")).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)


def test_toxicity_on_held_out_texts(spark, tmp_path):
    rng = random.Random(13)
    labels = [int(rng.random() < 0.3) for _ in range(500)]
    texts = []
    for bad in labels:
        words = prose(rng, 120, 300)
        for _ in range(3 * bad):
            words[rng.randrange(120)] = rng.choice(["loser", "idiot", "scum"])
        texts.append(" ".join(words))
    rows = toxicity.toxicity_scores(spark, _labelled(spark, tmp_path, [*texts, None, ""], labels, "toxic")).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 500]
    assert len(rows) == 502 and sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)


def test_stray_words_do_not_make_a_long_text_toxic(spark):
    model = toxicity.WordScores({b"scum": 4.5}, -0.1, 1.3)
    stray = ["word"] * 20_000
    stray[1000::2000] = ["scum"] * 10
    passage = ["word"] * 20_000
    passage[5000:5010] = ["scum"] * 10
    texts = frame(spark, [" ".join(stray), " ".join(passage), "word scum", "word", None])
    found = texts.select("doc_id", toxicity.find_toxic_segments(F.col("text"), model).alias("f")).orderBy("doc_id").collect()
    stray, passage, short, clean, none = (r.f for r in found)
    assert stray.evidence < 0 and not stray.segments
    assert passage.evidence > 20 and [(s.start, s.end) for s in passage.segments] == [(5000, 5010)]
    assert short.evidence > 3 and len(short.segments) == 1
    assert clean.evidence < 0 and none.evidence == 0 and not clean.segments and not none.segments


def test_words_for_clean_text_and_mild_words_keep_their_scores(spark):
    rows = [(" ".join(["the", "calm" if i % 8 < (1 if toxic else 6) else "a", "mild" if i % 8 < (6 if toxic else 3) else "b",
                       "scum" if toxic and i % 2 else "c"]), float(toxic)) for i in range(400) for toxic in (0, 1)]
    model = toxicity.fit_scores(spark.createDataFrame(rows, "text string, label double"))
    assert model.of(b"scum") > 2 and 0.3 < model.of(b"mild") < 1 and model.of(b"calm") < -1
    assert model.of(b"the") == model.of(b"unseen") == model.other


def test_linked_sets_of_all_small_sizes_share_a_key():
    rng = np.random.default_rng(17)
    for percent in (75, 80, 85):
        for size in range(4, 13):
            for smaller in range(-(-size * percent // 100), size):
                for _ in range(3000 if (size, percent) == (7, 80) else 40):
                    ngrams = rng.integers(0, 2**63, size).astype(np.uint64)
                    one, other = (near_duplicates.sketch_keys(x, percent) for x in (ngrams, ngrams[:smaller]))
                    shared = Counter((np.intersect1d(one, other) & np.uint64(63)).tolist())
                    assert any(n > near_duplicates.spare_cells(band) for band, n in shared.items()), (percent, size, smaller)


def test_linked_sets_share_more_cells_than_are_spare():
    rng = np.random.default_rng(19)
    for percent in (80, 85):
        for size in (16, 25, 33, 60, 70, 120, 130, 250, 300, 1000):
            for _ in range(60):
                common = rng.integers(0, 2**63, size).astype(np.uint64)
                apart = rng.integers(0, near_duplicates.most_differences(size, percent) + 1)
                other = common[apart // 2:]
                other = np.concatenate([other, rng.integers(0, 2**63, apart - apart // 2).astype(np.uint64)])
                if 100 * (size - apart // 2) < percent * (size + apart - apart // 2) or not apart:
                    continue
                keys = [near_duplicates.sketch_keys(x, percent) for x in (common, other)]
                shared = Counter((np.intersect1d(*keys) & np.uint64(63)).tolist())
                assert any(n > near_duplicates.spare_cells(band) for band, n in shared.items()), (percent, size, apart)


def test_larger_sets_never_use_fewer_cells():
    for percent in (75, 80, 85, 90):
        for band in range(2, 11):
            sizes = [n for n in range(1 << band, 3 << band) if near_duplicates.most_differences(n, percent)]
            used = [near_duplicates._cells_used(n, band, percent) for n in sizes]
            assert used == sorted(used), (percent, band)


def test_segments_are_maximal_and_found_in_linear_time():
    import time

    def plain(scores, offset=0):
        """Best segment (the longest, then the first of those with the largest sum), then the same on both sides."""
        best, sums = None, np.concatenate([[0.0], np.cumsum(scores)])
        for a in range(len(scores)):
            for b in range(a + 1, len(scores) + 1):
                if sums[b] - sums[a] > (best[2] if best else 0) + 1e-9:
                    best = (a, b, sums[b] - sums[a])
        if best is None:
            return []
        a, b, score = best
        return [*plain(scores[:a], offset), (a + offset, b + offset, score), *plain(scores[b:], offset + b)]

    rng = np.random.default_rng(23)
    for _ in range(200):
        scores = rng.normal(-0.2, 1, rng.integers(0, 25))
        got, expected = toxicity.maximal_segments(scores), plain(scores)
        assert [s[:2] for s in got] == [s[:2] for s in expected]

    def seconds(n):
        start = time.process_time()
        toxicity.maximal_segments(np.tile([1.0, -1.5], n))
        toxicity.maximal_segments(np.tile([1.5, -1.0], n))
        return time.process_time() - start

    seconds(1000)
    assert seconds(160_000) < 8 * seconds(40_000) + 0.2
