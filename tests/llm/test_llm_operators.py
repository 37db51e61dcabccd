"""The text corpus operators against brute-force versions and exact round trips on small rows.

All texts, credentials among them, are made up for the tests.
"""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelens.llm import line_frequency, near_copies, pairwise_quality, permuted_shards, restaurant_lm, secret_spans, template_leaks, token_files, tree_bpe, warc_files
from tablelens.session import job_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{i} stands here" for i in range(60))
TEXTS = [
    (1, LONG), (2, LONG), (3, LONG + " more"), (4, LONG.upper()), (5, None), (6, ""), (7, " \n\t "), (8, "one"), (9, "One"), (10, "é 中文。 x"),
    (11, "a b c d e a b c d e f"), (12, "same line\nsame line\n\nother # line"), (12, "same line\nsame line\n\nother # line"), (13, "x" * 9000), (None, "no id here"),
    (14, " a b c d e f g h i"), (15, "\n\ta b c d e f g h i j \x0b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "host", len(t or ""), 0.5, "clash") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, kept string").repartition(3)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def pair_set(text):
    w = words(text)
    return set(zip(w, w[1:])) if len(w) > 1 else set(w)


@pytest.mark.parametrize("size", [1, 2, 7, 100, 4097])
def test_permutation_is_complete_and_invertible(size):
    shuffled = permuted_shards.permute(np.arange(size), size, seed=3)
    assert sorted(shuffled) == list(range(size))
    assert (permuted_shards.restore(shuffled, size, seed=3) == np.arange(size)).all()


def test_shards_are_even_and_gapless(docs):
    rows = permuted_shards.assign_shards(docs, ["doc_id", "text"], shards=4).collect()
    counts = Counter(r.shard for r in rows)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(4) for i in range(counts[s])]
    assert permuted_shards.assign_shards(docs.limit(0), ["doc_id"], shards=4).count() == 0


def test_tree_encoding_equals_encoding_at_once():
    ranks = tree_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    small, whole = tree_bpe.TreeEncoder(ranks, leaf_chars=3), tree_bpe.TreeEncoder(ranks, leaf_chars=10**9)
    random, parts = np.random.default_rng(1), ["a", "'", "re", "'s", " ", "  ", "\n", "é", "中", "。", "12", ".", "!!", "　", "\x1c", " the"]
    for text in ["", LONG, *("".join(random.choice(parts, 40)) for _ in range(500))]:
        assert small.encode(text) == whole.encode(text)
        assert small.decode(small.encode(text)) == text.encode()


def test_remembered_pieces_are_bounded_by_their_size(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "CACHED_BYTES", 10_000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoder, plain = token_files.PieceEncoder(definition), Tokenizer.from_str(definition)
    for i in range(5):  # long texts without white space, made up for this test
        text = "".join(f"{(i * 7919 + j) % 9973}x" for j in range(3000))
        assert encoder.encode(pa.array([text]))[0].tolist() == plain.encode(text, add_special_tokens=False).ids
        assert encoder._keys.size == 1


def test_token_files_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path) as file:
        token_files.write_token_files(docs, file.read(), f"{scratch}/out")
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/out").collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_file(path), 0
    expected = sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in rows] == [i for i, _ in expected]
    for row, (_, text) in zip(rows, expected):
        assert row.start == at and row.token_ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        at += row.n_tokens


def test_archives_are_read_whole_from_ranges_of_any_size(spark, scratch):
    random = np.random.default_rng(2)
    pages = [(i, f"http://example.com/ä {i}", random.bytes(int(random.integers(0, 3000)))) for i in range(60)] + [(60, None, None), (61, "u", b""), (62, "u", warc_files.MAGIC * 50)]
    pages += [(i + 100, "copy", pages[i][2]) for i in range(5)]
    warc_files.write_archives(spark.createDataFrame(pages, "record_id long, uri string, payload binary").repartition(2), f"{scratch}/warc")
    first = {}
    for i, _, payload in sorted(pages, key=lambda p: p[0]):
        first.setdefault(payload or b"", i)
    for size in (777, 1 << 24):
        rows = {r.record_id: r for r in warc_files.read_archives(spark, f"{scratch}/warc", range_bytes=size).collect()}
        assert len(rows) == len(pages)
        for i, uri, payload in pages:
            payload = payload or b""
            assert rows[i].refers_to == (None if first[payload] == i else first[payload])
            assert rows[i].payload_bytes == len(payload) and rows[i].uri == (uri or "")
            assert rows[i].payload_digest == warc_files.payload_digest(payload)
            assert rows[i].payload == (payload if first[payload] == i else None)


def test_damaged_and_cut_records_are_reported(spark, scratch):
    # the damage is made for the test
    members = [warc_files._gzip(warc_files.warc_record(i, f"u{i}", b"payload %d " % i * 40, None)) for i in range(6)]
    members[1] = members[1][:-6] + b"\x00\x01" + members[1][-4:]
    members[3] = b"\x00" + members[3][1:]
    members[5] = members[5][:-12]
    os.mkdir(f"{scratch}/warc")
    with open(f"{scratch}/warc/part", "wb") as file:
        file.write(b"".join(members))
    place = lambda i: sum(map(len, members[:i]))
    for size in (50, 333, 1 << 24):
        rows = warc_files.read_archives(spark, f"{scratch}/warc", range_bytes=size).collect()
        assert sorted(r.record_id for r in rows if r.record_type == "response") == [0, 2, 4]
        damaged = sorted((int(re.search(r"byte (\d+)", r.problem)[1]), r.record_id) for r in rows if r.record_type == "damaged")
        assert damaged == [(place(1), 1), (place(3), None), (place(5), 5)]


def test_near_copies_equal_brute_force(docs):
    rows = near_copies.group_near_copies(docs).collect()
    assert len(rows) == len(TEXTS)
    known = {i: pair_set(t) for i, t in TEXTS if i is not None}
    root = {i: i for i in known}
    for _ in known:
        for a in known:
            for b in known:
                if known[a] and known[b] and 100 * len(known[a] & known[b]) >= 80 * len(known[a] | known[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id} == {(i, len(known[i]), root[i], root[i] == i) for i in known}


def test_block_links_connect_all_similar_sets():
    random = np.random.default_rng(4)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.where(random.random(200) < random.choice([0.02, 0.1, 0.2]), random.integers(1000, 9999, 200), base)).astype(np.uint64) for _ in range(80)]
    similar = {(i, j) for i in range(80) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}

    def roots(links):
        root = list(range(80))
        for _ in range(80):
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert roots(near_copies.links_in_block(sets)) == roots(similar)


def test_language_model_base_and_distribution(docs):
    rows = restaurant_lm.score_texts(docs, F.col("doc_id") % 3 == 0).collect()
    held = lambda i: i is not None and i % 3 == 0
    counts = Counter(w for i, t in TEXTS if not held(i) for w in [*words(t), None])
    size = sum(counts.values())
    expected = sorted((len(words(t)) + 1, round(sum(math.log10((counts[w] + 1) / (size + len(counts) + 1)) for w in [*words(t), None]), 6)) for _, t in TEXTS)
    assert sorted((r.n_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.score < 0 and r.train_tokens == size for r in rows)
    assert restaurant_lm.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_chances_of_a_context_sum_to_one(spark):
    random = np.random.default_rng(5)
    counted = [(c, w, int(n)) for c in range(4) for w, n in enumerate(random.integers(0, 9, 30))] + [(c, 99, 0) for c in range(5)]
    restaurants = restaurant_lm.Restaurants(spark.createDataFrame(counted, "context long, word long, n long"))
    for number in range(3):
        restaurants.sweep(number, number > 0)
    rows = restaurants.chances(2).collect()
    known = {r.word for r in rows if r["count"] > 0}
    for context in range(4):
        assert sum(r.chance for r in rows if r.context == context and (r.word in known or r.word == 99)) == pytest.approx(1)


def seatings(n):
    """All ways to seat n customers, as lists of table sizes."""
    ways = [[]]
    for _ in range(n):
        ways = [w[:i] + [w[i] + 1] + w[i + 1 :] for w in ways for i in range(len(w))] + [w + [1] for w in ways]
    return ways


def test_table_numbers_follow_their_exact_distribution():
    discount, parent_discount, context, parent, everywhere, n = 0.6, 0.4, 7, 3, 40, 7
    weights = np.zeros(n + 1)
    for sizes in seatings(n):
        weight = math.prod(math.prod(k - discount for k in range(1, size)) for size in sizes)
        for more in range(1, len(sizes)):
            weight *= (1 + discount * (context + more)) * (parent + more - parent_discount) / (1 + everywhere + more)
        weights[len(sizes)] += weight
    size = 20_000
    same = lambda x: np.full(size, x)
    drawn = restaurant_lm.draw_tables(same(n), same(context), same(parent), same(everywhere), (np.arange(size) + 0.5) / size, discount, parent_discount)
    assert np.allclose(np.bincount(drawn, minlength=n + 1) / size, weights / weights.sum(), atol=2 / size)


def test_table_numbers_of_many_customers():
    size = 400
    same = lambda x: np.full(size, x)
    uniform = (np.arange(size) + 0.5) / size
    # about 50 for each new table, which gives 73 tables on average for any large number of customers
    means = [restaurant_lm.draw_tables(same(n), same(10**9), same(10**5), same(14 * 10**11), uniform, 0.7, 0.5).mean() for n in (500, 512, 513, 3000, 10**7)]
    assert means == pytest.approx([73] * 5, abs=1.5)


def test_language_model_learns_which_words_follow(spark):
    # sentences made up for the test: each word has three likely followers
    random = np.random.default_rng(3)
    after = random.integers(0, 200, (200, 3))

    def text():
        word, out = int(random.integers(200)), []
        for _ in range(60):
            out.append(f"w{word}")
            word = int(after[word, random.integers(3)])
        return " ".join(out)

    scores = restaurant_lm.score_texts(spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string"), F.col("doc_id") % 5 == 0).cache()
    model, base = restaurant_lm.perplexity(scores).first()[0], restaurant_lm.perplexity(scores, "base_score").first()[0]
    assert model < 5 < 100 < base


def test_blocks_ask_for_many_pairs_in_few_rows(spark):
    # a text made up for the test: 20,000 contexts, and one of them before every other word
    text = " ".join(f"often w{i} x{i}" for i in range(20_000))
    found = spark.createDataFrame([(1, False, text)], "doc_id long, held_out boolean, text string").mapInArrow(restaurant_lm.text_blocks, "doc_id array<long>, held_out array<boolean>, words binary, tokens binary")
    blocks = found.withColumn("block", F.lit(0).cast("long")).cache()
    buckets = restaurant_lm.Buckets(16, restaurant_lm._frequent_words(blocks))
    asked = [restaurant_lm._asked(blocks, i, buckets).collect() for i in range(restaurant_lm.SLICES)]
    assert max(map(len, asked)) <= restaurant_lm.ROWS
    assert sum(len(r.words) // 8 for rows in asked for r in rows) == 3 * 20_000 + 1
    pairs = []
    for r in (r for rows in asked for r in rows):
        contexts = np.repeat(np.frombuffer(r.contexts, np.int64), np.frombuffer(r.followers, np.int32))
        pairs += [(r.bucket, int(c), int(w)) for c, w in zip(contexts, np.frombuffer(r.words, np.int64))]
    often = F.col("context").isin(buckets.frequent.view(np.int64).tolist())
    rows = spark.createDataFrame(pairs, "asked int, context long, word long").withColumn("part", F.when(often, F.shiftrightunsigned("word", 58)).otherwise(0).cast("long"))
    assert rows.where(buckets.of_rows() != F.col("asked")).count() == 0


def test_language_model_leaves_only_its_scores_on_disk(spark, docs):
    root = os.path.dirname(os.path.dirname(job_folder(spark, "lm")))
    written = lambda: {os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if f.endswith(".parquet")}
    before = written()
    scores = restaurant_lm.score_texts(docs, F.col("doc_id") % 3 == 0)
    assert scores.count() == len(TEXTS)
    assert written() - before == {f.removeprefix("file://") for f in scores.inputFiles()}


def test_leaks_are_found_with_other_numbers_and_names(spark):
    question = "A farmer called Anna sells 12 kg of fresh apples to her neighbour Peter, and Anna keeps 3.5 kg for the long winter months"
    texts = [
        (1, "Before. " + question + " after"), (2, question.replace("Anna", "Maria").replace("12", "40").replace("3.5", "7")),
        (3, "A farmer sells apples. " + LONG), (4, None), (5, ""), (6, question.replace("Anna sells", "Maria sells").replace("Anna keeps", "Peter keeps")),
    ]
    found = template_leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([("q", question), ("short", "too few words"), (None, None)], "item_id string, text string")).collect()
    assert {1, 2} <= {r.doc_id for r in found} <= {1, 2, 6} and {r.item_id for r in found} == {"q"}
    replaced = {r.doc_id: r.n_replaced for r in found}
    assert replaced[1] == 0 and replaced[2] >= 2


def test_a_repeated_phrase_with_another_name_hides_no_question():
    question = "On Monday he sold 5 apples to Miller and then walked home along the river"
    items = template_leaks.Questions(pa.table({"item_id": ["q"], "text": [question]}))
    texts = [question + "." + " Then he sold 5 apples to Smith." * 8, "Then he sold 5 apples to Smith. " * 8]
    assert list(items.leaks(pa.array(texts))) == [(0, "q", 1.0, 0)]


def test_verbatim_questions_of_every_kind_are_found():
    # questions and texts made up for the test
    random, names = np.random.default_rng(9), ["Anna", "Peter", "Maria", "Smith"]
    nouns = ["river", "apple", "train", "garden", "window", "letter", "stone", "market", "winter", "bridge"]
    long = [f"What does {random.choice(names)} sell to {random.choice(names)} for {i} euros near the {' '.join(random.choice(nouns, 6))}?" for i in range(40)]
    short = ["Who is Anna?", "Why?", "12 kg. How much?", "the old stone bridge"]
    items = template_leaks.Questions(pa.table({"item_id": [*range(len(long + short)), 99], "text": [*long, *short, ""]}))

    def recall(texts):
        return np.mean([i in {item for row, item, _, _ in items.leaks(pa.array(texts)) if row == i} for i in range(len(texts))])

    kinds = [str, str.lower, str.upper, lambda q: f"Yesterday they asked {q} and left", lambda q: f"LAST YEAR he wrote {q.upper()}", lambda q: q.replace("Anna", "Clara").replace("Smith", "Jones")]
    assert [recall([change(q) for q in long]) for change in kinds] == [1.0] * len(kinds)
    sentence = lambda q: f"One more. {q}\nAnother line"
    assert set(range(len(long), len(long + short))) == {item for _, item, _, _ in items.leaks(pa.array([sentence(q) for q in short]))}
    assert not list(items.leaks(pa.array(["Nobody knows why the old stone bridge fell", "Tell me who is Anna", "Why not?", "", None])))


def test_quality_cut_covers_all_labelled_rows(spark):
    # texts made up for the test, from clean to full of symbols
    rows = [(i, "a few plain words stand here " * 3 + "#$% " * (i % 97)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 97 < 60)) for i in range(600)], "doc_id long, quality int")
    model = pairwise_quality.fit_quality(table, labels, max_rows=50)
    known = [(i, t) for i, t in rows if zlib.crc32(str(i).encode()) % 5]
    raw = model.raw(pairwise_quality.style_features(pa.array([t for _, t in known])))
    assert model.cut == pytest.approx(np.quantile(raw, np.mean([i % 97 >= 60 for i, _ in known])))


def test_quality_ranks_held_out_rows_and_survives_missing_labels(spark, docs):
    random = np.random.default_rng(6)
    good = [" ".join(random.choice(["river", "the", "stone", "walks", "over", "green"], 60)) + "." for _ in range(200)]
    bad = [t.upper().replace(" ", "!! ") for t in good]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400)] + [(None, 1), (1, None)], "doc_id long, quality int")
    rows = pairwise_quality.with_quality(table, pairwise_quality.fit_quality(table, labels)).collect()
    assert min(r.score for r in rows if r.doc_id < 200) > max(r.score for r in rows if r.doc_id >= 200)
    plain = pairwise_quality.with_quality(docs, pairwise_quality.fit_quality(docs, labels.limit(0))).collect()
    assert len(plain) == len(TEXTS) and all(r.score == pytest.approx(pairwise_quality.ACCEPT) for r in plain)


def line_counts(text):
    text = text or ""
    found, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    covered = {j for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for j in range(i, i + 5)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_line_counts_equal_brute_force(docs):
    rows = line_frequency.judge_documents(docs).collect()
    assert sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows) == sorted(line_counts(t) for _, t in TEXTS)
    failed = lambda c: c[0] < 10 or 100 * c[4] > 20 * c[0]
    assert sorted((r.doc_id or 0, r.base_failed) for r in rows) == sorted((i or 0, failed(line_counts(t))) for i, t in TEXTS)


def test_repetitions_are_counted_in_texts_of_millions_of_words(spark):
    text = " ".join(f"{i}" for i in range((1 << 21) + 990)) + " p q r s t p q r s t"
    row = line_frequency.judge_documents(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).drop("text").collect()[0]
    assert (row.n_words, row.n_repeat_words) == ((1 << 21) + 1000, 10)


def test_documents_of_frequent_lines_are_rejected(spark):
    shared = "this line stands in every page of the host today"
    rows = [(i, f"{shared}\nshort own line {chr(97 + i)}", "a") for i in range(25)] + [(i, " ".join(chr(72 + i) + chr(97 + j) for j in range(25)), "a") for i in range(25, 50)]
    verdicts = {r.doc_id: r.kept for r in line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert verdicts == {i: i >= 25 for i in range(50)}


def test_frequent_lines_are_taken_out_of_kept_documents(spark):
    own = [f"first {chr(97 + i)} line of this text\n\n{{}}last {chr(97 + i)} line, which is longer than all the others together" for i in range(25)]
    rows = [(i, t.format(f"Copyright {i % 10}\n"), "a") for i, t in enumerate(own)] + [(99, "copyright 1\nb", "b"), (98, None, "a")]
    found = {r.doc_id: r for r in line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    for i, text in enumerate(own):
        assert found[i].text == text.format("") and found[i].kept
    assert found[99].text == "copyright 1\nb" and found[98].text is None


def test_other_documents_of_a_host_bring_no_line_back(spark):
    lines = [(i % 25, "a line of many pages") for i in range(50)] + [(i % 19, "a line of few pages") for i in range(38)]
    rows = [("a", i, [hash(x)]) for i, x in lines] + [("a", i, [i]) for i in range(100, 9000)]
    found = line_frequency.frequent_lines(spark.createDataFrame(rows, "host string, document long, hashes array<long>")).collect()
    assert [r.hash for r in found] == [hash("a line of many pages")]


def test_secrets_and_their_redaction(spark):
    token, digits = "k3JxQ9mZt7RbW2sLp8VhY4nC", "0f1e2d3c4b5a69788796a5b4c3d2e1f0"
    texts = [
        "é password = \"hunter22\" and token=ab token:abcdefg", f"AKIA{'Q' * 16} {digits}", f"key {token} end", "nothing wrong, Verylongwordwithoutanydigits123", None, "",
        "id 123e4567-e89b-12d3-a456-426614174000",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(secret_spans.KINDS[s.kind], texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in secret_spans.find_secrets(table).collect()}
    assert found[0] == [("assign", 'password = "hunter22'), ("assign", "token:abcdefg")]
    assert ("access", f"AKIA{'Q' * 16}") in found[1] and ("hex", digits) in found[1]
    assert [k for k, _ in found[2]] == ["random_text"] and not any(found[i] for i in (3, 4, 5, 6))
    clean = {r.doc_id: r.text for r in secret_spans.redact_secrets(table).collect()}
    assert clean[0] == 'é [secret]" and token=ab [secret]' and clean[1] == "[secret] [secret]" and clean[3] == texts[3] and clean[4] is None


def test_random_keys_of_each_character_class_are_found(spark):
    # keys made up for the test
    keys = {"random_hex": "9F3A07C4E1B85D26AF90", "random_text": "aB3dE5gHaB7kLmN9pQ3d", "random_lower": "q7x2m9fk4zt8w1hc6vbn", "random_upper": "MZXW6YTBOI5DK3LQ7GHA"}
    words = ["internationalization2024", "COUNTERREVOLUTIONARIES1848", "Internationalizations2024"]
    texts = [f"the string {x} stands here" for x in [*keys.values(), *words]]
    rows = secret_spans.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(secret_spans.KINDS[s.kind], texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in rows}
    assert [found[i] for i in range(len(texts))] == [[x] for x in keys.items()] + [[]] * len(words)


def random_spans(text):
    """Spans by the entropy of each window of each candidate, taken anew."""
    found = []
    for c in secret_spans.CLASSES:
        for match in re.finditer(c.pattern, text):
            value, own = match[0], []
            if re.search(c.required, value) and not re.search(re.sub(r"\(\?i\)", "", secret_spans.ALLOWED), value, re.I):
                for i in range(len(value) - 19):
                    counts = Counter(value[i : i + 20]).values()
                    if -sum(n / 20 * math.log2(n / 20) for n in counts) >= c.min_entropy - 1e-9:
                        start, end = match.start() + i, match.start() + i + 20
                        own[-1:] = [(own[-1][0], end)] if own and own[-1][1] >= start else [*own[-1:], (start, end)]
            found += [(start, c.kind, end) for start, end in own]
    return found


def test_random_strings_equal_a_search_of_each_window(spark):
    # strings made up for the test; some are longer than the pieces that are searched at once
    random, signs = np.random.default_rng(7), list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    texts = []
    for length in (19, 20, 21, 999, 1000, 1001, 1019, 2500, 30, 60):
        for few in (12, 20, 36, 64):
            own = random.choice(signs, few, replace=False)
            texts.append("é " + "".join(random.choice(own, length)) + " und " + "".join(random.choice(list("0123456789abcdef"), length)))
    rows = secret_spans.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(s) for s in r.secrets if s.kind > 2] for r in rows} == {i: sorted(random_spans(t)) for i, t in enumerate(texts)}


def test_time_follows_the_length_of_a_string(spark):
    # a string made up for the test; a quadratic search would take hours
    text = "".join(np.random.default_rng(8).choice(list("ABCDEFGHabcdefgh0123456789+/"), 300_000))
    found = secret_spans.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()[0].secrets
    assert found and found[-1].end > 290_000
