"""Each operator on small rows made up here, against a plain version of the same task."""

import gzip
import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import bpe, decontaminate, line_dedup, lm_score, near_dup, pii, quality, toxicity, url_filter, warc
from marquee.llm.queries import URL_RULES, tokenizer_file


def words(n, seed):
    """Made-up prose: sentences of invented words."""
    rng = random.Random(seed)
    out = ["".join(rng.choices(["ba", "ko", "ri", "tu", "sel", "mo"], k=rng.randint(2, 4))) for _ in range(n)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(out))


ODD = [None, "", " \n\t ", "one", "İ T̈ é 😀 <|endoftext|> it's", "x" * 5000, "a b " * 3000]


def frame(spark, texts):
    """Documents with an extra column whose name operators use as well."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n string")


def test_encoding_by_halves_equals_encoding_whole(spark):
    model = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(3)
    parts = ["a", "the", "ing", "'s", "'", "!", "1", "é", "e\u0301", "😀", "İ", "<|endoftext|>", " ", "\n", "ß"]
    encoder = bpe.TreeEncoder(model, leaf_chars=16, long_word=30)
    texts = ["".join(rng.choices(parts[:12] if i % 2 else parts, k=rng.randint(0, 300))) for i in range(300)]
    expected = [bpe._packed(e.ids) for e in model.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode_batch(texts) == expected


def test_encode_decode_rows(spark):
    model = Tokenizer.from_file(tokenizer_file())
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(frame(spark, ODD), tokenizer_file()), tokenizer_file()).collect()}
    for i, text in enumerate(ODD):
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].n == "kept"
        assert got[i].decoded == model.decode(ids, skip_special_tokens=False)


def test_passages_are_deleted_after_their_first_place(spark):
    shared, texts = words(60, 1), [words(80, s) for s in range(10, 14)]
    docs = [texts[0] + " " + shared, texts[1] + " oddly " + shared + " then more", texts[2], texts[2], texts[3], *ODD]
    rows = {r.doc_id: r for r in line_dedup.deduplicate(frame(spark, docs)).collect()}
    assert len(rows) == len(docs)
    assert rows[0].text == docs[0] and rows[2].text == docs[2] and rows[4].text == docs[4]
    assert shared[:40] not in rows[1].text and rows[1].text.startswith(texts[1]) and rows[1].text.endswith("then more")
    assert rows[3].text == "" and rows[3].n_deleted_words == 80
    assert rows[5].text is None and rows[6].text == ""


def test_deleting_passages_twice_replaces_the_count(spark):
    once = line_dedup.deduplicate(frame(spark, [words(60, 1), words(60, 1)]))
    twice = line_dedup.deduplicate(once)
    assert twice.columns == once.columns
    assert [r.n_deleted_words for r in twice.select("n_deleted_words").collect()] == [0, 0]


def test_every_repeated_run_of_fifty_words_goes(spark):
    """Short passages cut out anywhere, also of text without sentences, against a search of all runs."""
    rng, docs = random.Random(8), [words(150, s) if s % 2 else words(150, s).lower().replace(".", "") for s in range(200, 212)]
    for i in range(60):
        source, at, n = rng.choice(docs[:12]).split(), rng.randrange(90), rng.randint(48, 60)
        docs.append(f"{words(rng.randint(1, 30), 300 + i)} {' '.join(source[at : at + n])} {words(20, 400 + i)}")
    docs += ["la " * 49, "la " * 130, docs[3] + " " + docs[3]]
    first, expected = {}, []
    for d, text in enumerate(docs):
        tokens, gone = text.split(), set()
        for i in range(len(tokens) - 49):
            e, j = first.setdefault(tuple(tokens[i : i + 50]), (d, i))
            if e < d or j + 50 <= i:
                gone.update(range(i, i + 50))
        expected.append([w for i, w in enumerate(tokens) if i not in gone])
    rows = {r.doc_id: r for r in line_dedup.deduplicate(frame(spark, docs)).collect()}
    assert [rows[i].text.split() for i in range(len(docs))] == expected
    assert all(rows[i].n_deleted_words == len(docs[i].split()) - len(expected[i]) for i in rows)


def test_shingle_sets_hold_few_texts_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(120)), "text": [("x" * 999 + " ") * 500] * 120})
    tracemalloc.start()
    found = [i for i, _ in near_dup._sets([batch], "doc_id", "text")]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == list(range(120)) and most < 30_000_000


def test_near_duplicates_match_all_pairs(spark):
    rng, docs = random.Random(5), []
    for seed in range(6):
        base = words(120, seed).split()
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            docs.append(" ".join(copy))
    docs += [docs[0], *ODD]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dup.groups(frame(spark, docs), 85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(docs))}


def test_crowded_keys_are_not_split_into_more_tables(spark):
    """Documents that all share their first keys enter one table for each of these, not one for each pair of keys."""
    n, keys = 3 * near_dup.CROWD, near_dup.KEYS
    rows = [(i, list(range(2 * keys))) for i in range(n)] + [(n + i, [100 + k for k in range(2 * keys)]) for i in range(2)]
    found = near_dup.tables(spark.createDataFrame(rows, "doc_id long, keys array<long>")).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in found} == {i: keys if i < n else keys * keys for i in range(n + 2)}


def test_pairs_at_the_threshold_are_compared_in_full(spark):
    """Two sets of similarity 0.8 whose minhashes agree in fewer places than expected, by three deviations."""
    n = 2 * near_dup.KEYS * near_dup.KEY_HASHES
    same = math.ceil(0.8 * n - 3 * math.sqrt(0.8 * 0.2 * n))
    rows = [(1, [0] * n, list(range(90))), (2, [0] * same + [1] * (n - same), list(range(10, 100)))]
    full = spark.createDataFrame(rows, "doc_id long, least array<long>, shingles array<long>")
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    assert near_dup.confirm(pairs, full, 80).count() == 1 and near_dup.confirm(pairs, full, 81).count() == 0


def test_crowd_below_the_threshold_keeps_its_few_links(spark):
    """Eighty texts of about 0.7 similarity to each other, some of them with a closer one."""
    rng, base, sets = random.Random(3), words(60, 11).split(), []
    for i in range(80):
        copy = list(base)
        for at in rng.sample(range(5, 55), rng.choice([0, 1, 2, 2, 2, 3])):
            copy[at] = f"own{i}-{at}"
        for text in [copy, [*copy[:-1], f"end{i}"]] if i % 9 == 0 else [copy]:
            sets.append({hash(tuple(text[k : k + 5])) for k in range(56)})
    n = len(sets)
    linked = {(a, b) for b in range(n) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    full = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "doc_id long, shingles array<long>")
    members = full.selectExpr("doc_id", "doc_id as component", "0L as cluster")
    found = {(min(r), max(r)) for r in near_dup.candidates(members, full, 85).collect()}

    def group(pairs):
        label = list(range(n))
        for a, b in pairs:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
        return label

    assert group(found & linked) == group(linked)
    assert len(found) < n * n / 10


@pytest.mark.parametrize("block_words", [500_000, 15])
def test_benchmark_phrases(spark, block_words):
    item, short = words(25, 7), "Rare-phrase here"
    docs = ["x " + item + " y", " ".join(item.split()[3:13]), " ".join(item.split()[:9]), "a rare, PHRASE here b", *ODD]
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_items(frame(spark, docs), items, block_words=block_words).collect()}
    assert [len(got[i].hits) for i in range(4)] == [25, 10, 0, 3]
    assert [got[i]["items"] for i in range(4)] == [[1], [1], [], [2]]
    assert all(not got[i].hits for i in range(4, len(docs)))


def test_personal_data_spans(spark):
    # Invented addresses and numbers.
    text = "😀 a@b.co_d@e.org, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111, +1 (319) 555-5132."
    found = pii.find(frame(spark, [text, *ODD]))
    row = {r.doc_id: r for r in pii.listed(found).collect()}
    assert (row[0].n_email, row[0].n_ip, row[0].n_card, row[0].n_phone) == (2, 1, 1, 1)
    spans = [s.split(":") for s in row[0].spans.split(",")]
    assert [text[int(a) : int(b)] for _, a, b in spans] == ["a@b.co", "_d@e.org", "10.0.0.25", "4111 1111 1111 1111", "+1 (319) 555-5132"]
    assert row[1].spans == "" and row[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    masked = {r.doc_id: r.text for r in pii.mask(found).collect()}
    assert masked[0] == "😀 <email><email>, 10.0.0.256 <ip>, <card>, <phone>."


def test_terms_that_stand_by_one_entity_are_disclosing(spark):
    # An invented person who is always named near one invented address.
    texts = [f"{words(9, i)} ask Zorvan at z@mail.example now {words(9, 50 + i)}" for i in range(5)]
    texts += [f"{words(9, 90 + i)} ask them at once now" for i in range(20)]
    assert {r.term for r in pii.disclosing_terms(pii.base_spans(frame(spark, texts))).collect()} == {"zorvan"}


def test_copies_do_not_hide_disclosing_terms(spark):
    # An invented person and address; one of the texts is copied often, half of the copies with another end.
    texts = [f"{words(9, i)} ask Zorvan at z@mail.example now {words(20, 50 + i)}" for i in range(5)]
    texts += [texts[0] + f" end{i}" * (i % 2) for i in range(60)] + [f"{words(9, 90 + i)} ask them at once now" for i in range(20)]
    found = {r.term for r in pii.disclosing_terms(pii.base_spans(frame(spark, texts))).collect()}
    assert "zorvan" in found and not found & {"ask", "now"}


def test_common_words_are_ruled_out_before_the_whole_corpus_is_read(spark, monkeypatch):
    # An invented person and address.
    texts = [f"{words(9, i)} ask Zorvan at z@mail.example now {words(9, 50 + i)}" for i in range(5)]
    found = pii.base_spans(frame(spark, texts + [f"{words(9, 90 + i)} ask them at once now" for i in range(400)]))
    asked, shares = [], pii._shares
    monkeypatch.setattr(pii, "_shares", lambda docs, linked: asked.append({r.term for r in linked.collect()}) or shares(docs, linked))
    assert [tuple(r) for r in pii.disclosing_terms(found).collect()] == [("zorvan", 1.0)]
    assert asked[0] >= {"ask", "now", "zorvan"} and asked[1] == {"zorvan"}


def test_texts_are_not_shuffled_to_place_disclosing_terms(spark):
    # An invented person and address. Ids may repeat or be missing.
    texts = [f"{words(9, i)} ask Zorvan at z@mail.example now {words(9, 50 + i)}" for i in range(5)]
    rows = [*enumerate(texts), (4, "zorvan"), (4, "zorvan"), (4, "nobody"), (None, "Zorvan"), (5, None), (5, "Zorvan, zorvan"), (6, "")]
    found = pii.find(spark.createDataFrame(rows, "doc_id long, text string"))
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    got = sorted((r.doc_id or -1, r.text, [t.start for t in r.terms if r.text[t.start :][: t.length].lower() == "zorvan"]) for r in found.collect() if len(r.text) < 20)
    assert got == [(-1, "Zorvan", []), (4, "nobody", []), (4, "zorvan", [0]), (4, "zorvan", [0]), (5, "", []), (5, "Zorvan, zorvan", [0, 8]), (6, "", [])]


def test_toxicity_is_learned_beyond_seen_endings(spark):
    # "grub" with any ending stands for an insult.
    texts = [words(30, i) + (f" you grub{words(1, 900 + i).lower()}" if i % 3 == 0 else "") for i in range(240)]
    docs = frame(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert sum((got[i] >= 0.5) == (i % 3 == 0) for i in range(180, 240)) >= 57
    assert all(0 <= s <= 1 for s in got.values())
    assert toxicity.train(docs, labels.filter("toxic = 0")).keys() == {""}


def test_baseline_counts_are_exact_and_pairs_help(spark):
    texts = [words(60, i % 20) for i in range(60)] + ODD
    rows = lm_score.score(frame(spark, texts), frame(spark, texts[:40])).collect()
    train = [w for t in texts[:40] for w in [*t.lower().split(), None]]
    times = Counter(train)
    for r in rows:
        tokens = [*re.findall(rb"[^\x20\x09-\x0D]+", (texts[r.doc_id] or "").encode().lower()), None]
        known = {w.encode() if w else None for w in train}
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in known for t in tokens), len(train))
        counts = [times[t and t.decode()] for t in tokens]
        assert r.base_score == pytest.approx(sum(math.log10((c + 0.5) / (len(train) + 0.5 * (len(times) + 1))) for c in counts))
    assert sum(r.score for r in rows if 40 <= r.doc_id < 60) > sum(r.base_score for r in rows if 40 <= r.doc_id < 60)


def test_words_are_looked_up_where_the_filter_and_the_frequent_words_end(spark, monkeypatch):
    docs = frame(spark, [words(120, s) for s in range(30)] + ODD)
    whole = {r.doc_id: r for r in lm_score.score(docs, docs).collect()}
    monkeypatch.setattr(lm_score, "FREQUENT_WORDS", 8)
    small = {r.doc_id: r for r in lm_score.score(docs, docs, max_bytes=64).collect()}
    for i, r in whole.items():
        assert (small[i].n_known, small[i].base_score) == (r.n_known, pytest.approx(r.base_score))
        assert small[i].score == pytest.approx(r.score, rel=0.03)


def test_following_words_share_one_and_one_partition_is_enough(spark):
    """After a word seen seven times with seven followers, all words together have a chance of one."""
    followers = [f"w{i}" for i in range(7)]
    training = frame(spark, [f"start {w}" for w in followers])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        asked = frame(spark, ["start", *(f"start {w}" for w in followers), "start start", "start unseen", ""])
        rows = {r.doc_id: r.score for r in lm_score.score(asked, training).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Each text ends: after a word seen once always with the end, after the others never.
    end = 0.4 * 7.5 / (21 + 0.5 * 10)
    start = 10 ** rows[0] / end
    seen = sum(10 ** rows[i] / start / (0.6 + end) for i in range(1, 8))
    others = 10 ** rows[8] / start / end + 10 ** rows[9] / start / end + end
    assert seen + others == pytest.approx(1)


def test_archives_survive_damage(spark, scratch):
    pages = [(1, "http://a/ b", "<p>" + "x" * 200), (2, None, "<p>" + "x" * 200), (3, "http://c", None), (4, "http://d", "é")]
    path = os.path.join(scratch, "warc")
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    rows = {r.record_id: r for r in warc.read(spark, path).collect()}
    assert len(rows) == 4 and rows["<urn:page:2>"].refers_to == "<urn:page:1>" and rows["<urn:page:2>"].payload_bytes == 203
    data = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path)) if f.startswith("part"))
    # Deliberately corrupted: a byte in the first payload is changed, and the last record is cut short.
    broken = data.replace(b"<p>xx", b"<p>yx", 1)[:-3]
    found = list(warc.salvage(broken))
    assert sum(h is not None for _, _, h, _ in found) == 2 and found[0][2] is None and found[-1][1] == len(broken)


def test_written_archives_can_be_compressed(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://a/{i}", f"<p>{i % 40} é" + "x" * 2000) for i in range(50)], "page_id long, url string, html string")
    found = {}
    for kind in ("none", "gzip"):
        path = os.path.join(scratch, kind)
        warc.write(pages, path, compression=kind)
        rows = warc.read(spark, path).drop("file", "start", "end").collect()
        found[kind] = sorted(rows, key=lambda r: r.record_id), sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
    assert found["gzip"][0] == found["none"][0] and len(found["gzip"][0]) == 50
    assert found["gzip"][1] * 4 < found["none"][1]


def test_compressed_archives_keep_every_valid_record():
    def record(i):
        page = random.Random(i).randbytes(3000).hex().encode()
        block = b"HTTP/1.1 200 OK\r\n\r\n" + page
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: {i}\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(page).hexdigest()}\r\nContent-Length: {len(block)}"
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    def ids(data):
        found = list(warc.salvage(data))
        assert found[0][0] == 0 and found[-1][1] == len(data)
        return [int(h["warc-record-id"]) for _, _, h, _ in found if h is not None]

    records = [record(i) for i in range(60)]
    each, one = b"".join(map(gzip.compress, records)), gzip.compress(b"".join(records))
    assert ids(each) == ids(one) == list(range(60))
    # Deliberately corrupted: the first magic bytes, bytes in the middle, and a missing end.
    assert ids(b"??" + each[2:]) == list(range(1, 60))
    assert ids(one[:-2000]) == list(range(59))
    middle = len(one) // 2
    assert ids(one[:middle] + bytes(2000) + one[middle + 2000 :])[:29] == list(range(29))
    assert ids(records[0] + b"?" + each) == [0, *range(60)]


def test_rules_and_hosts(spark):
    urls = ["http://A.example.NET/en/1", "http://example.net/de", "x://b.example.com/de/?q", "http://q.org/fr/2#x", "http://net.com/a", None, "no-scheme", "http://x.net"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge(rows, URL_RULES).collect()}
    assert got[0] == ("a.example.net", "example.net/en/", "allow")
    assert got[1][1:] == ("net/", "block") and got[2][1:] == ("example.com/de/", "block") and got[3][1:] == ("org/fr/", "allow")
    assert got[4][1:] == (None, "allow") and got[5] == got[6] == ("", None, "allow") and got[7][1] is None


def test_faulty_texts_are_not_kept(spark):
    good = [words(80, i) for i in range(60)]
    bad = [" ".join(w + "###" for w in words(80, 100 + i).split()) for i in range(6)] + ["same words here again " * 30]
    got = {r.doc_id: r for r in quality.verdicts(frame(spark, good + bad + ODD)).collect()}
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i in range(60, 67))
    assert got[66].n_repeat_words == got[66].n_words == 120


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).filter("false")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    outputs = [
        bpe.digests(docs, tokenizer_file()), line_dedup.deduplicate(docs), near_dup.groups(docs), decontaminate.find_items(docs, items), pii.listed(pii.find(docs)),
        toxicity.score(docs, toxicity.train(docs, labels)), lm_score.score(docs, docs), quality.verdicts(docs),
    ]
    assert [df.count() for df in outputs] == [0] * len(outputs)
    assert decontaminate.find_items(frame(spark, ["x"]), items).filter(F.size("hits") > 0).count() == 0
