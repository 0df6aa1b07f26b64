"""Text operators against plain-Python versions, on small made-up documents."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm import fingerprints, jaccard, lines, passages, quality, tokens

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"


def made_up_documents():
    """Random words with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopäé", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, block = text(40), "\n".join(text(6) for _ in range(40))
    docs = [text(rng.randint(1, 120)) for _ in range(60)]
    docs += [docs[3]] * 5 + [docs[4].upper(), docs[5] + "  \n", docs[6].replace(" ", "\t")]
    base = text(150).split()
    for _ in range(12):  # near copies of each other, some of them just below the threshold
        copy = list(base)
        for i in rng.sample(range(150), rng.randint(0, 6)):
            copy[i] = rng.choice(vocabulary)
        docs.append(" ".join(copy))
    docs += [f"{text(9)} {passage} {text(20)}" for _ in range(6)] + [f"{text(8)}\n{block}\n{text(5)}" for _ in range(4)]
    docs += ["", None, " ", "one", "two words", "x " * 300, "ab " * 13, "\n\n\n", "😀 émoji 😀", text(6000)]
    return [(i, t, "en" if i % 3 else None, f"s{i % 4}") for i, t in enumerate(docs)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def shingles(text, n):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = WORDS.findall(low)
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_finds_every_link(docs, rows):
    sets = {i: shingles(t, 4) for i, t, *_ in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, n=4, percent=85).collect()}
    assert got == {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("block", [20_000, 2])
def test_repeated_passages_go_where_a_smaller_id_has_them(docs, rows, block, monkeypatch):
    monkeypatch.setattr(passages, "_BLOCK_PIECES", block)
    first = {}
    for i, text, *_ in rows:
        words = WORDS.findall(text or "")
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    expected = {}
    for i, text, *_ in rows:
        words = WORDS.findall(text or "")
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(k, k + 13)}
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated(docs).collect()}
    assert got == expected


def test_texts_that_lose_nothing_take_one_python_step(docs):
    plan = passages.remove_repeated(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 3  # find and cut those that lose words; keep the others


def test_neighbouring_repeated_windows_are_stored_together(spark):
    passage = " ".join(f"w{i}" for i in range(112))
    texts = [(1, 1, passage), (2, 2, f"one two {passage} three"), (3, 3, " ".join(["same"] * 90)),
             (4, 4, " ".join(["same"] * 80))]
    found = passages.repeated_windows(spark.createDataFrame(texts, "id long, key long, text string")).collect()
    places = {k: passages.window_starts(np.array([r.at for r in found if r.key == k])).tolist() for k in (2, 4)}
    assert {r.key for r in found} == {2, 4}
    assert places == {2: list(range(2, 102)), 4: list(range(68))}
    assert len(found) < 60  # 168 windows


def test_texts_are_passed_on_a_few_at_a_time():
    rows = pa.RecordBatch.from_pydict({"key": list(range(64)), "text": ["x" * (1 << 17)] * 64})
    bitmap = np.array([0b1011], dtype=np.uint64)
    kept = list(passages._rows_in(iter([rows]), bitmap, False))
    assert sorted(k for b in kept for k in b.column("key").to_pylist()) == [2, *range(4, 64)]
    assert max(b.column("text").nbytes for b in kept) < 1 << 21


def test_pieces_of_several_texts_are_merged_and_given_in_order():
    texts = [pa.array(["a", "b"]), pa.array(["b", "c"]), pa.array(["a"])]
    piece = np.array([9, 5, 5, 7, 9], dtype=np.uint64)
    ids = np.array([4, 3, 2, 6, 8])
    merged = [b.to_pylist() for b in passages._merged_pieces(piece, piece, ids, ids, texts)]
    row = lambda p, low, high, words: {"anchor": p, "piece": p, "id": low, "last": high, "words": words}
    assert merged == [[row(9, 4, 8, "a"), row(5, 2, 3, "b")], [row(7, 6, 6, "c")]]


def test_pieces_come_again_when_a_later_block_finds_more(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(passages, "_BLOCK_PIECES", 2)
    passage = " ".join(f"w{i}" for i in range(13))
    # One anchor; each piece has a first word of its own and occurs twice, 20 documents apart.
    pieces = [(1, i % 20, i, i, f"a{i % 20} {passage}") for i in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pieces)], names=["anchor", "piece", "id", "last", "words"])
    found = {}
    for out in passages._locate(13)(iter([batch])):
        for row in out.to_pylist():
            found[row["piece"]] = [min(s) for s in zip(row["sources"], found.get(row["piece"], row["sources"]))]
    assert found == {i: [i, 0] for i in range(20)}


def test_no_task_gets_all_pieces_of_a_common_passage(spark, monkeypatch):
    locate = passages._locate

    def limited(window):
        def counted(batches):
            pieces = collections.Counter()
            for batch in batches:
                pieces.update(batch.column("anchor").to_pylist())
                assert max(pieces.values(), default=0) <= 4
                yield batch
        found = locate(window)
        return lambda batches: found(counted(batches))

    monkeypatch.setattr(passages, "_BLOCK_PIECES", 2)
    monkeypatch.setattr(passages, "_locate", limited)
    passage = " ".join(f"w{i}" for i in range(30))
    texts = [f"a{i} b{i} c{i} {passage} d{i} e{i}" for i in range(20)] * 2
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.kept_text for r in passages.remove_repeated(df).collect()}
    assert got == {i: texts[0] if i == 0 else "" if i >= 20 else f"a{i} b{i} c{i} d{i} e{i}" for i in range(40)}


def test_quality_measures_match_plain_counts(docs, rows):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text, *_ in rows:
        text = text or ""
        words, seen, repeats = WORDS.findall(text), set(), 0
        for line in text.split("\n"):
            repeats += bool(WORDS.search(line)) and line in seen
            seen.add(line)
        counts = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {j for k in range(len(words) - 4) if counts[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), repeats, len(covered)), i
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_tokens_equal_those_of_the_whole_text(docs, rows):
    import tiktoken

    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    whole = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = tokens.encode(docs, ranks, chunk_chars=200, overlap_chars=40).cache()
    assert {r.doc_id: r.tokens for r in encoded.collect()} == {i: whole.encode_ordinary(t or "") for i, t, *_ in rows}
    digests = {r.doc_id: r.decoded_sha256 for r in tokens.token_digests(encoded, ranks).collect()}
    assert digests == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t, *_ in rows}


def test_fingerprints_of_edited_texts(docs, rows):
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    order = sorted(rows, reverse=True, key=lambda r: r[0])
    for place, (i, text, *_) in enumerate(order):
        text, following = text or "", order[(place + 1) % len(order)][1] or ""
        part = len(text) // 3
        edited = text[:len(text) - part] + following[:part]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited) or "\n" in text
    assert got[3].fingerprint == got[60].fingerprint


def test_fingerprints_add_up():
    import pyarrow as pa

    whole, swapped, a, b = fingerprints.to_text(*fingerprints.fingerprints(
        pa.array(["a b c d\nx y z", "x y z\na b c d", "a b c d", "x y z"])))
    assert whole == swapped == fingerprints.combine(a, b)
    assert fingerprints.combine(whole, b, delete=True) == a


def test_likeness_is_close_to_the_cosine_of_word_runs():
    import pyarrow as pa

    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [rng.choices(vocabulary, k=200) for _ in range(100)]
    edited = [words[:2 * i] + rng.choices(vocabulary, k=200 - 2 * i) for i, words in enumerate(texts)]
    runs = lambda words: collections.Counter(zip(words, words[1:], words[2:]))
    length = lambda counts: sum(n * n for n in counts.values()) ** 0.5
    exact = [sum(n * b[run] for run, n in a.items()) / length(a) / length(b)
             for a, b in zip(map(runs, texts), map(runs, edited))]
    found = fingerprints.likeness(*(part for side in (texts, edited) for part in fingerprints.fingerprints(
        pa.array([" ".join(words) for words in side]))))
    assert sum(abs(a - b) > 0.15 for a, b in zip(found, exact)) <= 1


def test_likeness_of_very_long_repetitive_texts():
    import pyarrow as pa

    long = " ".join(["a"] * 65_538)  # 2 ** 16 equal runs
    parts = [fingerprints.fingerprints(pa.array([text])) for text in (long, long[:-10] + " b")]
    assert fingerprints.likeness(*parts[0], *parts[1])[0] > 0.99


def test_repeated_blocks_of_lines_stay_once(docs, rows):
    texts = {i: t for i, t, *_ in rows}
    got = {r.doc_id: r for r in lines.remove_repeated_chunks(docs).collect()}
    assert set(got) == set(texts)
    holders = [i for i, t in texts.items() if t and t.count("\n") > 10]
    assert got[holders[0]].text == texts[holders[0]]
    for i in holders[1:]:
        assert got[i].n_removed_lines >= 2
        assert len(got[i].text.split("\n")) == len(texts[i].split("\n")) - got[i].n_removed_lines
    assert all(r.text == texts[i] for i, r in got.items() if r.n_removed_lines == 0)


def test_repeated_blocks_of_lines_go_whole(spark, rows):
    texts = dict((i, t) for i, t, *_ in rows if t)
    block = "first line\nsecond line\nthird line"
    texts |= {200: f"own start\n{block}\nown end", 201: f"{block}\nother end", 202: f"other start\n{block}", 203: block,
              204: f"{block}\n{block}", 205: "same\n" * 5, 206: "third line\nsecond line", 207: "second line"}
    first, expected = {}, {}
    for i, text in texts.items():
        own = text.removesuffix("\n").split("\n")
        gone = set()
        for k, pair in enumerate(zip(own, own[1:])):
            doc, at = first.setdefault(pair, (i, k))
            if doc != i or k - at >= 2:
                gone |= {k, k + 1}
        expected[i] = ("\n".join(line for k, line in enumerate(own) if k not in gone) if gone else text, len(gone))
    assert [expected[i] for i in (201, 202, 203, 204)] == [("other end", 3), ("other start", 3), ("", 3), ("", 6)]
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in lines.remove_repeated_chunks(df).collect()}
    assert got == expected


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    repeated = spark.createDataFrame([(1, "a b c d e f", None, None)] * 3 + [(None, "a b c d e f", None, None)], SCHEMA)
    for operator in (jaccard.near_duplicates, passages.remove_repeated, quality.judge, lines.remove_repeated_chunks,
                     fingerprints.edited_fingerprints):
        assert operator(empty).count() == 0, operator
        assert operator(repeated).count() == 4, operator


def test_clean_texts_in_rare_or_unlisted_languages_stay(spark):
    # Made-up sentences. Italian has many documents but no word list, Russian has one document.
    rng = random.Random(3)
    speak = lambda words: " ".join(rng.choices(words.split(), k=120))
    english = quality.COMMON_WORDS["en"] + " house river letter morning garden window market silver"
    italian = "il gatto dorme sulla sedia mentre fuori piove ancora forte perché oggi siamo rimasti tutti dentro casa nostra"
    russian = "кошка спит на стуле пока за окном идёт сильный дождь и мы сегодня весь день сидим дома вместе"
    noise = "QX7 ZZ9 KP3 W88 JJ2 VB5 T04 RR6 MM1 XC0"
    rows = [(i, speak(english), "en") for i in range(30)] + [(100 + i, speak(italian), "it") for i in range(25)]
    rows += [(200, speak(russian), "ru"), (201, speak(italian), None), (300, speak(noise), "en"), (301, speak(noise), "it")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rejected = {r.doc_id for r in quality.judge(df).where("not kept").collect()}
    assert rejected == {300, 301}


def test_columns_named_like_those_inside_operators(spark):
    ranks = {bytes([i]): i for i in range(256)}
    df = spark.createDataFrame([(1, "a b\nc d\ne", "en", "k", "d", "n"), (2, "a b\nc d\nf " + "x" * 90, "en", "k", "d", "n")],
                               "doc_id long, text string, lang string, _key string, _dropped string, n_words string")
    cleaned = {r.doc_id: r for r in lines.remove_repeated_chunks(df).collect()}
    assert sum(r.n_removed_lines for r in cleaned.values()) == 2 and {(r._key, r._dropped) for r in cleaned.values()} == {("k", "d")}
    encoded = tokens.encode(df, ranks, chunk_chars=20, overlap_chars=5).collect()
    assert all(bytes(r.tokens).decode() == r.text and r._key == "k" for r in encoded)
    assert {r.n_words for r in quality.judge(df).collect()} == {5, 6}
