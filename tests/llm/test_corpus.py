"""Corpus operators against brute force on small texts, odd rows included.

All texts, keys and messages here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from conflictlake.llm import decontaminate, language, mixing, quality, quotes, repeats, rules, secrets, shards, similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choices("abdeilmnorst", k=rnd.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(5)
    base = [sentence(rnd, n) for n in (3, 12, 18, 40, 60, 150, 400)]
    out = []
    for i in range(120):
        words = rnd.choice(base).split()
        for _ in range(rnd.choice([0, 0, 1, 2, 5])):
            words[rnd.randrange(len(words))] = sentence(rnd, 1)
        text = " ".join(words) + rnd.choice(["", "\n" + base[4], "\n| # $ |\n| # $ |"])
        out.append((i, text, rnd.choice(["en", "fr", None]), rnd.choice(["a", "a", "b", None]), 1))
    out += [(200, None, None, None, None), (201, "", "en", "a", 0), (202, " \n\t ", "en", "b", 4), (203, "ab " * 900, "en", "b", 0),
            (None, out[0][1], "en", "a", 1), (5, out[6][1], "fr", "b", 1), out[7], out[7], (204, "é" * 400, "fr", "c", 400)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None, size: int) -> frozenset:
    w = WORD.findall((text or "").lower())
    return frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


@pytest.mark.parametrize(("size", "a", "b"), [(3, 9, 10), (5, 4, 5)])
def test_similar_documents_match_all_pairs(docs, rows, size, a, b):
    sets = [shingle_set(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if x and both * b >= a * len(x | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    low = {}
    for g, r in zip(group, rows, strict=True):
        if r[0] is not None:
            low[g] = min(low.get(g, r[0]), r[0])
    expect = sorted((repr(r[0]), len(x), low.get(g) if x else r[0]) for r, x, g in zip(rows, sets, group, strict=True))
    got = similar.similar_documents(docs, size, (a, b)).collect()
    assert sorted((repr(r["id"]), r["n_shingles"], r["component_id"]) for r in got) == expect


def test_one_of_each_group_stays(docs):
    kept = similar.one_of_each(docs)
    before, again = ([r["group_key"] for r in similar.similar_documents(x).filter("n_shingles > 0").collect()]
                     for x in (docs, kept))
    assert kept.columns == docs.columns and len(set(before)) == len(set(again)) == len(again)


def test_different_texts_stay_whatever_their_ids(spark):
    a, b, c, d = (sentence(random.Random(i), 30) for i in range(4))
    texts = [(None, a), (None, b), (None, b), (7, c), (7, d), (None, c), (8, d + " more")]
    kept = similar.one_of_each(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted([(a, None), (b, None), (c, 7), (d, 7)])


def test_repeated_bytes_match_brute_force(spark):
    rnd = random.Random(2)
    shared = sentence(rnd, 60)
    texts = [(i, sentence(rnd, 30) + shared[rnd.randrange(40):] + sentence(rnd, rnd.randrange(30))) for i in range(30)]
    texts += [(40, "xy" * 300), (41, "é" * 200), (42, None), (43, "short"), (44, texts[3][1])]
    seen, expect = set(), []
    for i, text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(data[p:p + 100])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        expect.append((i, sum(gone), sha256(kept).hexdigest()))
    got = repeats.without_repeats(spark.createDataFrame(texts, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r["id"], r["n_removed"], sha256(r["kept"]).hexdigest()) for r in got) == expect


def test_rule_counts_match_brute_force(docs, rows):
    expect = []
    for _, text, *_ in rows:
        w = WORD.findall(text or "")
        runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        times = Counter(runs)
        again = {j for i, r in enumerate(runs) if times[r] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expect.append((len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                       len(lines) - len(set(lines)), len(again)))
    got = rules.judge(rules.text_measures(docs, ["doc_id", "lang", "source"]), ["lang", "source"]).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(tuple(r[n] for n in names) for r in got) == sorted(expect)
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_limits_change_smoothly_with_the_size_of_a_group(spark):
    def limit(n: int) -> float:
        data = [("en", "big", 100, 400 + i % 100) for i in range(2000)] + [("en", "own", 100, 900 + i % 10) for i in range(n)]
        measured = spark.createDataFrame(data, "lang string, source string, n_words long, word_chars long").selectExpr(
            "*", "0L AS n_symbols", "0L AS n_dup_lines", "false AS base_failed")
        return rules.group_limits(measured, ["lang", "source"]).filter("__source = 'own'").first()["max_word_length"]

    few, below, above, many = (limit(n) for n in (2, 199, 201, 20000))
    assert abs(below - above) < 0.02 and few < below < above < many


def test_shards_are_even_and_gapless(docs, rows):
    got = shards.shard_by_size(docs, 4).collect()
    slots = defaultdict(list)
    size = Counter()
    for r in got:
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += len((r["text"] or "").encode()) + 8
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) <= 2 * max(len((r[1] or "").encode()) + 8 for r in rows)


def test_equal_texts_share_a_shard_unless_it_is_too_small(spark):
    copies = {"a" * 92: 60, "b" * 92: 25, "c" * 42: 30, "d" * 192: 4, "e" * 92: 3}
    texts = [t for t, n in copies.items() for _ in range(n)] + [f"text {i} " + "x" * (i % 90) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = shards.shard_by_size(docs, 10).collect()
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r["shard"]] += len(r["text"]) + 8
        slots[r["shard"]].append(r["slot"])
        homes[r["text"]].add(r["shard"])
    share = sum(size.values()) / 10
    assert len(got) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 60 * 100 > share > 25 * 100
    assert {t for t, h in homes.items() if len(h) > 1} == {"a" * 92} and len(homes["a" * 92]) == 2
    assert max(size.values()) < 1.1 * share and min(size.values()) > 0.9 * share


def test_stretches_cover_every_byte_once():
    rnd = random.Random(3)
    for _ in range(300):
        at, large = 0, []
        for _ in range(rnd.randint(0, 6)):
            at += rnd.choice([0, rnd.randint(1, 500)])
            large.append((at, rnd.randint(1, 9), rnd.randint(8, 90)))
            at += large[-1][1] * large[-1][2]
        total, n = at + rnd.randint(1, 300), rnd.randint(1, 9)
        pieces = shards.stretches(large, total, n)
        assert pieces[0][0] == 0 and len({start for start, _ in pieces}) == len(pieces)
        assert all(0 <= shard < n for _, shard in pieces)
        size = Counter()
        for (start, shard), (end, _) in zip(pieces, [*pieces[1:], (total, 0)], strict=True):
            size[shard] += end - start
        assert max(size.values()) <= total / n + max([s for _, _, s in large], default=0) + 1


def test_mix_reaches_targets_and_caps(spark):
    rnd = random.Random(1)
    data = [(i, rnd.choice(["a", "b", "c", None]), int(rnd.paretovariate(1.3) * 20)) for i in range(4000)]
    mixed, stats, targets = mixing.mix(spark.createDataFrame(data, "doc_id long, source string, size long"))
    taken = Counter()
    for r in mixed.collect():
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    assert sum(targets.values()) == pytest.approx(1.5 * sum(s for _, s in stats.values()))
    # A document is taken whole, so a source can be off by about its largest one.
    largest = {s: max(d[2] for d in data if d[1] == s) for s in targets}
    assert all(abs(taken[s] - t) <= 0.01 * t + largest[s] for s, t in targets.items())


def test_columns_of_any_name_keep_their_values(spark):
    row = (1, "some words of a text", "a", 11, 12, 13, 14)
    one = spark.createDataFrame([row], "doc_id long, text string, source string, row_hash int, copies int, size int, row int")
    items = spark.createDataFrame([(1, "Which words are these?")], "item_id long, text string")
    for kept in (mixing.repeated_by_mix(one), decontaminate.without_leaks(one, items), similar.one_of_each(one)):
        assert kept.columns == one.columns and {tuple(r) for r in kept.collect()} == {row}


def test_excess_of_full_sources_is_shared_again():
    got = mixing.capped_targets({"a": 10, "b": 100, None: 100}, {"a": 5, "b": 2, None: 1}, 240, 2)
    assert got == {"a": 20.0, "b": pytest.approx(440 / 3), None: pytest.approx(220 / 3)}


def test_secrets_are_scanned_once_and_found_by_path(spark, scratch):
    key = "AKIA" + "ABCDEFGH12345678"
    texts = [(1, f"é token = 'abcdefghijkl' {key}"), (2, "password: short"), (3, f"é token = 'abcdefghijkl' {key}"),
             (4, None), (5, "x" + "0123456789abcdef0")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r["path"]: [tuple(f) for f in r["findings"]] for r in secrets.scan_versions(frame.filter("doc_id < 3"), f"{scratch}/l").collect()}
    assert found == {1: [(2, 0, 23), (25, 1, 45)], 2: []}
    everything = {r["path"]: len(r["findings"]) for r in secrets.scan_versions(frame, f"{scratch}/l").collect()}
    assert everything == {1: 2, 2: 0, 3: 2, 4: 0, 5: 1}
    assert spark.read.parquet(f"{scratch}/l").count() == 4


def test_reworded_questions_are_found_and_chance_is_not(spark):
    item = "If Anna buys 12 apples for 30 cents each and then Anna sells 12 of them, what does the trader earn today"
    other = item.replace("Anna", "Boris").replace("12", "45").replace("30", "70")
    mixed_up = item.replace("12", "45", 1).replace("Anna", "Boris", 1)
    texts = [(1, "some words before. " + item), (2, "we ask: " + other), (3, "we ask: " + mixed_up), (4, "plain text " * 9), (5, None),
             (6, "we ask: " + other.replace("Boris sells", "Carl sells"))]
    leaks = decontaminate.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                          spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string"))
    assert {(r["id"], r["item"], r["reworded"]) for r in leaks.collect()} == {(1, 7, False), (2, 7, True), (3, 7, True)}


def leaked(spark, item: str, *texts: str) -> list[int]:
    found = decontaminate.benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"),
                                          spark.createDataFrame([(1, item)], "item_id int, text string"))
    return sorted(r["id"] for r in found.collect())


def test_equal_numbers_may_be_replaced_differently(spark):
    item = "In a small class there are 3 boys and 3 girls who all like to read, so how many children are there"
    assert leaked(spark, item, item.replace("3 b", "4 b").replace("3 g", "5 g"), "nothing here") == [0]


def test_copies_in_other_case_are_found(spark):
    item = "If Anna buys 12 apples for 30 cents each and then Anna sells 12 of them, what does the trader earn today"
    assert leaked(spark, item, item.lower(), item.upper(), item) == [0, 1, 2]


@pytest.mark.parametrize("item", ["What is the capital of France?", "What is 12 + 45 + 78 + 99 + 100 + 5 + 17?",
                                  "小明有三个苹果。他又买了五个苹果。现在他一共有多少个苹果？"])
def test_short_and_unspaced_items_are_found(spark, item):
    assert leaked(spark, item, f"Quiz. {item} Answer below.", "What is the capital of Peru? 小明有三个梨。") == [0]


def test_quoting_replies_form_conversations(spark):
    messages = [(1, "Shall we meet on Monday?"), (2, "Yes, gladly.\n\nOn Friday Ann wrote:\n> Shall we  meet on\n> Monday?"),
                (3, "See you.\n> Yes, gladly.\n>> Shall we meet on Monday?"), (4, "> never sent\nA new topic"), (5, None), (None, "lost")]
    got = {r["message_id"]: (r["conversation_id"], r["reply_to"], r["turn"], r["text"]) for r in
           quotes.conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()}
    assert got == {1: (1, None, 0, "Shall we meet on Monday?"), 2: (1, 1, 1, "Yes, gladly."), 3: (1, 2, 2, "See you."),
                   4: (4, None, 0, "A new topic"), 5: (5, None, 0, ""), None: (None, None, 0, "lost")}


def places(spark, messages):
    found = quotes.conversations(spark.createDataFrame(messages, "message_id long, text string").repartition(3)).collect()
    return {r["message_id"]: (r["conversation_id"], r["reply_to"], r["turn"]) for r in found}


def test_deeper_and_trimmed_quotes_link(spark):
    # Made-up mail: message 2 was never stored, and message 5 quotes two short lines of message 4.
    messages = [(1, "Is the hall free?"), (3, "Good.\n> It is.\n>> Is the hall free?"), (4, "Two things:\nBring tea.\nBring cups.\nThanks"),
                (5, "Will do.\n> Bring tea.\n> Bring cups."), (6, "Fine.\n> lost\n>> lost too\n>>> Will do.")]
    assert places(spark, messages) == {1: (1, None, 0), 3: (1, 1, 1), 4: (4, None, 0), 5: (4, 4, 1), 6: (4, 5, 2)}


def test_repeated_messages_link_to_the_latest_before(spark):
    # Made-up mail: everyone says hello, and every hello gets an answer.
    messages = [m for i in range(0, 600, 3) for m in ((i, "Hello"), (i + 1, f"Answer {i}\n> Hello"))]
    assert places(spark, messages) == {k: v for i in range(0, 600, 3) for k, v in ((i, (i, None, 0)), (i + 1, (i, i, 1)))}


def test_a_short_line_quoted_alone_links(spark):
    # Made-up mail: 3 quotes one short line of 1, 4 two lines of no stored message, 5 also a known passage further down.
    messages = [(1, "Hello all\nShall we meet at five?\nThanks"), (2, "The room is booked until Friday evening.\nThanks"),
                (3, "Yes.\n\n> Shall we  meet at five?"), (4, "No.\n\n> Did it rain?\n> Thanks"),
                (5, "Fine.\n\n> Thanks\n> > Hello all\n> > Shall we meet at five?\n> > Thanks")]
    rows = quotes.conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r["message_id"]: r["reply_to"] for r in rows} == {1: None, 2: None, 3: 1, 4: None, 5: 1}


def test_only_lines_before_a_quote_are_dropped(spark):
    # Made-up mail.
    texts = ["On Linux, run:\nmake", "Le code suivant:\n\nx = 1\n> old", "Yes.\nOn Friday Ann wrote:\n\n> On Linux, run:", "El resultado es:"]
    got = quotes.conversations(spark.createDataFrame(list(enumerate(texts)), "message_id int, text string")).collect()
    assert [r["text"] for r in sorted(got)] == ["On Linux, run:\nmake", "Le code suivant:\n\nx = 1", "Yes.", "El resultado es:"]


def test_classifiers_on_held_out_documents(spark, sf001):
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = [r for r in language.document_languages(spark, sf001).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in found) >= 0.98 * len(found)
    label = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = [r for r in quality.scored_documents(spark, sf001).collect() if r["held_out"] and r["doc_id"] in label]
    assert sum(r["predicted"] == label[r["doc_id"]] for r in found) >= 0.95 * len(found)


@pytest.fixture(scope="module")
def sf001():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_empty_tables(spark, empty, scratch):
    assert shards.shard_by_size(empty, 3).count() == 0
    assert similar.one_of_each(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert mixing.repeated_by_mix(empty).count() == 0
    assert secrets.scan_versions(empty, f"{scratch}/l").count() == 0
    assert rules.judge(rules.text_measures(empty, ["lang", "source"]), ["lang", "source"]).count() == 0
    assert quality.accepted_documents(empty, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.without_leaks(empty, items).count() == 0
    assert quotes.conversations(empty, "doc_id").count() == 0
    assert language.prototypes(empty) == {}
    assert empty.select(language.predict_language(empty["text"], {})).count() == 0


def test_other_rules_of_a_known_kind_find_shorter_values(spark):
    # The value is made up for the test.
    found = spark.range(1).select(secrets.find_secrets(F.lit("id deadbeef99"), [("hex", r"([0-9a-f]+)", 8)]).alias("f"))
    assert [tuple(x) for x in found.first()["f"]] == [(3, 0, 13)]
