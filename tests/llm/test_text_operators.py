"""Operators on texts against brute force, exact round trips and held-out labels.

All texts, numbers and labels are made up for the tests.
"""

import hashlib
import re
import time
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from topiclake.llm import byte_bpe, chat, near_duplicates, private_data, quality_rules, range_coder, toxicity
from topiclake.llm.near_duplicates import Similarity, near_duplicate_groups
from topiclake.llm.packing import pack_documents, plan
from topiclake.llm.site_quality import SiteQuality
from topiclake.llm.token_store import read_tokens, write_tokens
from topiclake.llm.tokens import TextEncoder, tokenizer_file
from topiclake.llm.vector_search import top_vectors

ODD = [None, "", " ", "\n\n", "a", "A b", "a  b \n c ", "x\0y\x01 z", "it's  \t\n don't  ", "é́ é 日本 語 😀", "<|endoftext|> x", "word " * 3000, "q" * 5000]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Random texts, exact copies, and copies with a few other words."""
    draw = np.random.default_rng(seed)
    made: list[str | None] = list(ODD)
    for _ in range(count):
        words = [f"w{n}" for n in draw.integers(0, 500, draw.integers(5, 120))]
        made.append(" ".join(words))
        for _ in range(draw.integers(0, 4)):
            copy = list(words)
            for at in draw.integers(0, len(copy), draw.integers(0, 5)):
                copy[at] = f"n{draw.integers(0, 10**6)}"
            made.append(" ".join(copy))
    return made


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "a", "s") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, band string")  # columns whose names clash


def components(rows: list, words: int, percent: int) -> dict:
    sets = {}
    for row in rows:
        found = re.findall("[^\x20\x09-\x0d]+", (row["text"] or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[row["doc_id"]] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_near_duplicate_groups(documents, words, percent):
    got = near_duplicate_groups(documents, Similarity(words, percent)).collect()
    want = components(documents.collect(), words, percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_edited_copies_of_one_text(spark, monkeypatch):
    """Many copies share buckets, but only some of them are alike enough."""
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 1 << 18)
    draw = np.random.default_rng(5)
    rows = []
    for i in range(400):
        words = [f"w{n}" for n in range(100)]
        for at in draw.choice(100, 2, replace=False):
            words[at] = f"n{draw.integers(0, 10**9)}"
        rows.append((i, " ".join(words)))
    copies = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(copies, Similarity(3, 90)).collect()}
    assert got == components(copies.collect(), 3, 90)


def test_missing_and_repeated_ids_in_the_pipeline(spark):
    one, two, three = (" ".join(f"{kind}{n}" for n in range(60)) for kind in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two), (None, f"{one} more"), (2, three), (2, f"{two} more"), (3, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(row) for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, one), (2, three), (2, f"{two} more"), (3, None), (None, None)], key=str)


def test_empty_tables(spark, work_dir):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    definition = tokenizer_file("word_bpe_49k.json")
    assert near_duplicate_groups(none).count() == pack_documents(none, definition).count() == 0
    assert quality_rules.rule_ledger(none).count() == private_data.redact(none, private_data.fit_trees(none)).count() == 0
    write_tokens(none, definition, f"{work_dir}/empty")
    assert read_tokens(spark, f"{work_dir}/empty").count() == 0
    assert toxicity.score_documents(none, toxicity.fit([], [])).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(name):
    own = [text or "" for text in texts()]
    library = Tokenizer.from_str(tokenizer_file(name))
    library.encode_special_tokens = True
    want = [one.ids for one in library.encode_batch(own, add_special_tokens=False)]
    assert [ids.tolist() for ids in TextEncoder(tokenizer_file(name)).encode(pa.array(own))] == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_are_cut_where_no_token_reaches(name):
    """Random mixtures (made up for the test) of what split patterns treat specially."""
    pieces = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "'", "'t", "'ll", "a", "B", "xyz", "é", "ß", "×", "n\u0303", "\u0301", "\u00a0", "\u3000"]
    pieces += ["\u0085", "\x01", "\x1c", "5", "12", "½", ",", "...", "-", "(", "<|endoftext|>", "漢字", "\u1100", "\u1161", "👍🏽", "Σ", "İ", "_"]
    draw = np.random.default_rng(11)
    own = ["".join(draw.choice(pieces, draw.integers(0, 12))) for _ in range(20_000)]
    encoder = TextEncoder(tokenizer_file(name))
    want = encoder.tokenizer.encode_batch(own, add_special_tokens=False)
    assert [ids.tolist() for ids in encoder.encode(pa.array(own))] == [one.ids for one in want]


def test_byte_bpe_equals_reference_and_decodes(documents):
    content = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(content)
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(documents, content)
    want = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    for row in encoded.collect():
        text = want[row["doc_id"]]
        assert row["ids"] == reference.encode_ordinary(text)
        assert row["starts"] == reference.decode_with_offsets(row["ids"])[1]
    assert {r["doc_id"]: r["text"] for r in byte_bpe.decode_documents(encoded, content).collect()} == want


def test_a_character_cut_in_two_reads_as_a_mark(spark):
    content = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = byte_bpe.encode_documents(spark.createDataFrame([(1, "a語")], "doc_id int, text string"), content)
    cut = ids.withColumn("ids", F.expr("slice(ids, 1, size(ids) - 1)"))
    row = byte_bpe.decode_documents(cut, content).first()
    assert row["text"].startswith("a\ufffd") and "a語".encode().startswith(bytes(row["data"]))


def test_token_store_round_trip(spark, documents, work_dir):
    definition = tokenizer_file("byte_bpe_50k.json")
    write_tokens(documents, definition, f"{work_dir}/tokens")
    rows = sorted(read_tokens(spark, f"{work_dir}/tokens").collect(), key=lambda r: r["doc_id"])
    encoder, start = TextEncoder(definition), 0
    for row, source in zip(rows, sorted(documents.collect(), key=lambda r: r["doc_id"]), strict=True):
        ids = [*encoder.encode(pa.array([source["text"]], pa.string()))[0].tolist(), 0]
        assert (row["ids"], row["start"], row["n_tokens"]) == (ids, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_range_coder_blocks():
    draw = np.random.default_rng(3)
    for ids in ([], [7], [0] * 5000, draw.integers(0, 50_000, 9001), draw.zipf(1.5, 7000) % 60_000, [2**32 - 1, 0, 5]):
        ids = np.array(ids, np.uint32)
        assert (range_coder.decode(range_coder.encode(ids)) == ids).all()
    group = range_coder.encode(draw.integers(0, 50, 4000).astype(np.uint32))
    group["data"] = group["data"][:40] + bytes([group["data"][40] ^ 1]) + group["data"][41:]
    with pytest.raises(range_coder.CorruptBlock):
        range_coder.decode(group)


def test_packing(documents):
    placed = pack_documents(documents, tokenizer_file("word_bpe_49k.json"), capacity=256).collect()
    encoder = TextEncoder(tokenizer_file("word_bpe_49k.json"))
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in placed:
        by_document[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    total = 0
    for source in documents.collect():
        ids = [*encoder.encode(pa.array([source["text"]], pa.string()))[0].tolist(), 0]
        total += len(ids)
        pieces = sorted(by_document[source["doc_id"]], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"], r["length"]) for r in pieces] == [(i, 256 * i, len(ids[256 * i : 256 * i + 256])) for i in range(-(-len(ids) // 256))]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + 256], "<u4").tobytes()) for r in pieces)
    for places in by_sequence.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(by_sequence) <= 1.05 * total / 256 + 1


def test_plan_finds_exact_fillings():
    assert sum(times for times, _ in plan({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 10)) == 4
    assert sum(times for times, _ in plan({10: 7, 1: 10}, 10)) == 8


def test_plan_of_many_equal_lengths():
    """Using the filling of least waste as often as possible would take 375 sequences, best fit takes 317."""
    lengths = {800: 200, 700: 400, 300: 600}
    patterns = plan(lengths, 2048)
    assert sum(times for times, _ in patterns) <= 317
    assert all(sum(pattern) <= 2048 for _, pattern in patterns)
    assert {x: sum(times * pattern.count(x) for times, pattern in patterns) for x in lengths} == lengths


def test_quality_measures_and_policies(spark, documents):
    ledger = quality_rules.rule_ledger(documents)
    source = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    for row in ledger.collect():
        words = re.findall("[^\x20\x09-\x0d]+", source[row["doc_id"]])
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        covered = {i + step for at in places.values() if len(at) > 1 for i in at for step in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    alone = {r["rule"]: r["failed"] for r in quality_rules.ablation(ledger, quality_rules.BASE_POLICY).collect()}
    assert alone["few_words"] == ledger.where("n_words < 50").count()


def test_toxicity_on_held_out_texts():
    draw = np.random.default_rng(5)
    ordinary = lambda: " ".join(f"{a}{b}" for a, b in draw.choice(["tion", "ing", "the", "or", "an", "ea"], (80, 2)))
    rude = lambda: f"{ordinary()} grumblefoot {ordinary()} snotwhistle {draw.choice(['mudbrain', 'dungheap'])}"
    found = toxicity.fit([rude() for _ in range(80)], [ordinary() for _ in range(200)])
    score = lambda made: found.score(found.count(pa.array(made)))
    assert (score([rude() for _ in range(40)]) >= 0.3).all() and (score([*(ordinary() for _ in range(40)), "", None]) < 0.3).all()


def test_site_quality_keeps_good_documents(spark):
    draw = np.random.default_rng(2)
    good = lambda: " ".join(f"w{n}" for n in draw.integers(0, 900, 80))
    rows = [(i, f"s{i % 3}", None if i % 5 else "x", "spam $$$ " * 40 if i % 4 == 0 else good()) for i in range(200)] + [(200, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(120)], "doc_id bigint, quality int")
    scored = SiteQuality(documents, labels).score(documents).where("doc_id between 120 and 199").collect()
    assert all((r["quality"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in scored) and len(scored) == 80


def test_private_data_is_found_and_redacted(spark):
    rows = [
        ("a@b.com_x@y.org, a@b", "[EMAIL][EMAIL], a@b"),
        ("é 4111 1111 1111 1111 😀 10.0.0.1 999.1.1.1", "é [CARD] 😀 [IP] 999.1.1.1"),
        ("call +1 (988) 555-2485.", "call [PHONE]."),
        ("", ""),
        (None, None),
    ]
    documents = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id int, text string")
    got = {r["doc_id"]: r["text"] for r in private_data.redact(documents, private_data.Trees()).collect()}
    assert got == {i: want for i, (_, want) in enumerate(rows)}


def test_chat_reads_back(spark):
    said = r"\### Assistant: </turn> <\/turn> #\## user: ok"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (2, 0, "assistant", None), (2, None, "a: b\n", "</turn"), (3, 0, None, "x"), (3, 0, None, "x")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r["conv_id"]: r for r in chat.summarize(formatted).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1]["turns_sha256"] == digest(f"user\n{said}\nassistant\n{said}\n") and got[1]["loss_sha256"] == digest(said)
    assert got[2]["turns_sha256"] == digest("a: b\n\n</turn\nassistant\n\n") and got[3]["n_turns"] == 2
    assert {r["conv_id"]: r["first_error"] for r in formatted.collect()} == {1: None, 2: 1, 3: 1}


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(0, 0.1, (400, 16)).astype(np.float32)
    vectors[100:250] = vectors[0]  # a large group of equal vectors
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(400, None), (401, [None] * 16), (402, [float("nan")] * 16), (403, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for row in top_vectors(table.where("vec_id % 50 = 0"), table).orderBy("query_id", "rank").collect():
        got[row["query_id"]].append((row["vec_id"], row["score"]))
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        want = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        assert got[query] == [(i, scores[i]) for i in want]
    assert len(got) == 8


def test_stages_pass_on_columns_of_any_name(spark):
    """Names that the operators use themselves; the texts and labels are made up."""
    names = ["quality", "evidence", "private_data", "_email", "_row", "_text", "row", "cut", "level0", "_mean"]
    said = [f"word{i} and some more words {i * 7}. Write to someone{i}@mail.example now." for i in range(60)]
    table = spark.createDataFrame([(i, text, "s", "en", len(text)) for i, text in enumerate(said)], "doc_id int, text string, source string, lang string, n_chars int")
    table = table.select("*", *[F.col("doc_id").alias(name) for name in names])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id int, quality int, toxic int")
    kept = SiteQuality(table, labels).keep_good(table, least=0.0)
    clean = private_data.redact(kept, private_data.fit_trees(kept))
    assert clean.columns == table.columns
    rows = clean.collect()
    assert len(rows) == 60
    assert all(row[name] == row["doc_id"] for row in rows for name in names)
    assert all("[EMAIL]" in row["text"] and "@" not in row["text"] for row in rows)


def test_quoting_insults_once_does_not_blind_the_detector():
    """All texts are made up for the test."""
    draw = np.random.default_rng(5)
    plain = lambda: " ".join(f"w{n}" for n in draw.integers(0, 400, 40))
    rude = lambda: f"{plain()} you {draw.choice(['blockhead', 'nitwit', 'dimwit'])} {plain()}"
    toxic, ordinary = [rude() for _ in range(80)], [plain() for _ in range(300)]
    detector = toxicity.fit(toxic, [*ordinary, "They shouted blockhead, nitwit and dimwit at each other."])
    scores = lambda made: detector.score(detector.count(pa.array(made)))
    assert (scores([rude() for _ in range(50)]) >= 0.3).mean() > 0.9
    assert (scores([plain() for _ in range(200)]) >= 0.3).mean() < 0.05


def test_short_secrets_and_local_numbers_are_redacted(spark):
    """All of this data is made up."""
    said = {
        "password: hunter2 works": "password: [SECRET] works",
        "call (988) 555-2485 now": "call [LOCAL_PHONE] now",
        "SSN 078-05-1120.": "SSN [IDENTITY].",
        "my api key is sk-abc123": "my api key is [SECRET]",
        "key abcdEFgh4111111111111111XyZq99 end": "key [SECRET] end",
        "or +1 212 555 0147 instead": "or [PHONE] instead",
        "a password reset, the secret garden and a token economy": None,
        "from 2026-11-03 to 2026-12-05, 1,000 of 20,000": None,
    }
    table = spark.createDataFrame([(i, text) for i, text in enumerate(said)], "doc_id int, text string")
    got = [row["text"] for row in private_data.redact(table, private_data.fit_trees(table)).orderBy("doc_id").collect()]
    assert got == [clean or text for text, clean in said.items()]


def test_long_texts_of_control_strings_are_escaped_in_linear_time(spark):
    said = "### " * 40_000 + "<\\/turn></turn>"
    turns = spark.createDataFrame([(1, 0, "assistant", said), (1, 1, "user", "ok")], "conv_id int, turn int, role string, text string")
    started = time.monotonic()
    row = chat.summarize(chat.format_conversations(turns)).first()
    assert time.monotonic() - started < 10
    assert row["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest() and row["first_error"] == 1
