"""Operators made of column expressions: URLs, chats, surrogates, source mixes."""

import math
import re

from starforge.llm import chat, mixing, pii, urls


def test_url_rules_and_listed_hosts(spark):
    pages = [("https://www.Example.NET/en/1?q", "www.example.net", "/en/1", "example.net/en/", "allow"),
             ("http://a.net/x#y", "a.net", "/x", "net/", "block"), ("http://b.org/fr/2", "b.org", "/fr/2", "org/fr/", "allow"),
             ("http://spam.example.org/", "spam.example.org", "/", None, "block"),
             ("http://fine.example.org", "fine.example.org", "", None, "allow"),
             ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow")]
    df = spark.createDataFrame([(p[0],) for p in pages], "url string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(df, urls.unwanted_hosts(df)).collect()}
    assert got == {p[0]: p[1:] for p in pages}


def test_cascade_and_join_agree_for_every_key(spark):
    keys = spark.range(5000).selectExpr("concat('host', id) as host", "id")
    listed = keys.where("id % 7 = 0").select("host")
    for bits in (1 << 25, 64):  # the second is too small for a cascade
        got = urls.listed_in(keys, "host", listed, max_bits=bits)
        assert got.where("listed != (id % 7 = 0)").count() == 0
        assert got.count() == 5000


def test_chat_events_fold_and_read_back(spark):
    # Made-up chat turns, with text that looks like control strings.
    odd = r"a <|end|> b <\|start|> c <\\| \### </turn>"
    events = [(1, 0, 1, 1, "delta", "user", odd), (1, 1, 1, 1, "delta", "assistant", "dra"),
              (1, 1, 1, 2, "delta", "assistant", "ft"), (1, 1, 1, 3, "regenerate", "assistant", None),
              (1, 1, 1, 4, "delta", "assistant", "final "), (1, 1, 1, 5, "delta", "assistant", odd),
              (1, 2, 1, 1, "delta", "user", "typo"), (1, 2, 1, 2, "edit", "user", "fixed"),
              (2, 0, 1, 1, "delta", None, None)]
    df = spark.createDataFrame(events, "conv_id long, turn long, message_id int, seq int, kind string, role string, text string")
    chats = chat.render(chat.fold_events(df))
    got = {r[0]: (r[1], r[2]) for r in chats.select(
        "conv_id", chat.parse(chats.formatted), chat.learned_text(chats.segments)).collect()}
    assert [tuple(t) for t in got[1][0]] == [("user", odd), ("assistant", "final " + odd), ("user", "fixed")]
    assert got[1][1] == "final " + odd
    assert [tuple(t) for t in got[2][0]] == [("", "")]


def test_surrogates_keep_type_identity_and_clean_text(spark):
    # Made-up personal data.
    texts = ["Mail jo.doe7@corp.example or call +1 (017) 555-7713, again jo.doe7@corp.example.",
             "Server 10.1.2.3, card 4929 3483 8514 6306, Mrs Jones met Mr. Smith.", "Version 1.2.3 of 2024, clean.", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in pii.replace_personal_data(df, "key").collect()}
    assert [got[i].text for i in (2, 3, 4)] == texts[2:]
    mails = re.findall(r"\S+@[\w.]+\w", got[0].text)
    assert len(mails) == 2 and mails[0] == mails[1] != "jo.doe7@corp.example"
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[0].text) and "555-7713" not in got[0].text
    assert re.search(r"Server \d+\.\d+\.\d+\.\d+, card \d{4} \d{4} \d{4} \d{4}, Mrs \w+ met Mr\. \w+\.", got[1].text)
    assert not re.search("10.1.2.3|4929|Jones|Smith", got[1].text)


def test_surrogates_are_distinct_even_in_short_formats(spark):
    values = spark.range(600).selectExpr("concat('a', id % 10, '@h', id, '.example') as value").unionByName(
        spark.range(300).selectExpr("concat('Mr N', translate(cast(id as string), '0123456789', 'abcdefghij')) as value"))
    drawn = pii.draw_surrogates(values, "key")
    assert drawn.count() == drawn.select("surrogate").distinct().count() == 900
    assert drawn.join(values.withColumnRenamed("value", "surrogate"), "surrogate").count() == 0


def test_sources_meet_their_targets(spark):
    # Made-up sizes: a large source, small ones that reach their cap, and one without a name.
    rows = [(i, "big", 1 + i % 50) for i in range(3000)] + [(5000 + i, "small", 3) for i in range(20)]
    rows += [(6000 + i, None, 10 + i % 7) for i in range(400)] + [(7000, "void", 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, words int")
    got = mixing.mix(df, size=df.words).toPandas()
    assert len(got) == len(rows) and got.copies.between(0, 3).all()
    taken = (got["size"] * got.copies).groupby(got.source.fillna("-")).sum()
    targets = got.groupby(got.source.fillna("-")).agg(target=("target", "first"), total=("source_size", "first"))
    assert abs(targets.target - taken).max() <= 3
    assert (targets.target <= 3 * targets.total + 1e-6).all() and targets.target["small"] == 180


def test_rates_equal_those_of_a_plain_solver(spark):
    # Made-up sizes; the targets ask for less, more, all repeats and nothing.
    cells = {1: [(1, 5), (7, 40), (300, 2)], 2: [(2, 9), (50, 3), (90, 1)], 3: [(4, 2)], 4: [(6, 1), (9, 1)]}
    shares = {1: 0.3, 2: 2.6, 3: 3.0, 4: 0.0}
    targets = {place: shares[place] * sum(size * n for size, n in own) for place, own in cells.items()}
    got = mixing.balanced_tilts(
        spark.createDataFrame([(p, s, n) for p, own in cells.items() for s, n in own], "place long, size long, n long"),
        spark.createDataFrame(list(targets.items()), "place long, target double"), 3)
    got = {r.place: r.tilt for r in got.collect()}
    assert got[3] == math.inf and got[4] == -math.inf
    for place in (1, 2):
        low, high = -10.0, 10.0
        for _ in range(200):  # plain bisection
            tilt = (low + high) / 2
            taken = sum(n * s * math.exp(min(tilt * s, math.log(3))) for s, n in cells[place])
            low, high = (tilt, high) if taken < targets[place] else (low, tilt)
        assert abs(got[place] - tilt) < 1e-5 * abs(tilt)


def test_mix_of_empty_tables_repeated_rows_and_clashing_columns(spark):
    schema = "doc_id long, source string, text string, size string, target string, place int, tilt int"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a", "one two", "x", "y", 1, 1)] * 2 + [(2, "b", None, "x", "y", 1, 1), (None, None, "three", "x", "y", 1, 1)]
    got = mixing.mix(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["size"] for r in got) == [0, 1, 2, 2]
    assert len({r.copies for r in got if r.doc_id == 1}) == 1 and {r.place for r in got} == {1}
