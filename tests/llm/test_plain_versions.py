"""Reports on whole tables against plain Python versions. All texts, chats and credentials are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kiln.llm import chat, licenses, mixing, secrets

#: Letters of either case, but only ASCII ones.
NAMES = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in x) for x in ("password", "passwd", "secret", "token", "api_?key"))
#: Each kind's pattern, the group that must be long enough, and how long.
SECRETS = {
    "assign": (rf"""({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
PIECES = [
    "token", "API_KEY", "apikey", "Passwd", "secret", "password", "=", ": ", "'", '"', " ", "\n", "é", "😀", "hunter2", "a/b+c.d=e_f-g",
    "AKIA", "AKIAABCDEFGH1234", "0123456789abcdef", "0123456789abcdef" * 2, "ſecret", "toKen", "x", "\t", "-",
]


def plain_spans(text: str) -> list[tuple]:
    found = []
    for no, (kind, (pattern, group, least)) in enumerate(SECRETS.items()):
        found += [(m.start(), no, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_secrets_match_a_plain_scan(spark, scratch):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PIECES, k=draw.randrange(40))) for _ in range(400)] + [None, "", "😀 token=" + "a" * 100_000]
    spark.createDataFrame(list(enumerate(texts + texts[:50])), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in secrets.document_secrets(spark, str(scratch)).collect()}
    assert len(found) == len(texts) + 50
    for doc, text in enumerate(texts + texts[:50]):
        spans, row = plain_spans(text or ""), found[doc]
        told = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = Counter(x[2] for x in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"]), text
        assert row.base_sha256 == hashlib.sha256(told.encode()).hexdigest(), text
        assert set(told.split(",")) - {""} <= set(row.spans.split(","))


def test_license_phrases_match_a_plain_scan(spark):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    draw = random.Random(4)
    parts = ["GNU", "general", "Public", "license", "Apache", "cc", "BY", "mit", "é", "permit", "x1", "K", "by-"]
    texts = ["".join(draw.choice(parts) + draw.choice([" ", "-", "\n", ", ", "_", ""]) for _ in range(draw.randrange(60))) for _ in range(400)]
    texts += [None, "", "cc by " * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", licenses.license_finds("text").alias("f"))
    for doc, found in rows.collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[doc] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for x, label in phrases.items() for i in range(len(words)) if words[i : i + len(x.split())] == x.split()]
        starts = [i for i, _ in places]
        assert (found.n_words, found.n_base, found.first_word, found.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert found.base_labels == ",".join(sorted({label for _, label in places}))
        assert {x for _, x in places} <= set(found.labels.split(",")) and 0 <= found.score <= 1


def plain_targets(sizes: dict) -> dict:
    """Share by weight, fix the sources that reach their limit, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, open_sources, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if 2 * sizes[s] <= level * weight[s]}
        for s in full or open_sources:
            targets[s] = 2 * sizes[s] if full else level * weight[s]
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    return targets


def test_mix_targets_match_repeated_sharing(spark):
    draw = random.Random(5)
    for n in (1, 2, 7, 40):
        sizes = {s: draw.choice([0, 1, 10, 500, 20_000]) for s in [None, *(f"{draw.choice('aZé')}{i}" for i in range(n))]}
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in mixing.source_targets(rows.unionAll(rows.selectExpr("source", "0L as size"))).collect()}
        assert found == pytest.approx(plain_targets(sizes))


def test_every_slot_has_one_of_many_sources(spark):
    """One source holds a third of all words, and most of the others own less than a slot."""
    draw = random.Random(7)
    sizes = {f"host{i}": draw.choice([0, 1, 3, 900]) for i in range(3000)} | {"host": 500_000}
    targets = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long").repartition(5))
    found = {r.source: r for r in targets.collect()}
    assert {s: r.target for s, r in found.items()} == pytest.approx(plain_targets(sizes))
    assert [found[s].source_no for s in sorted(sizes)] == list(range(1, len(sizes) + 1))
    slots = 20_000
    schedule = mixing.slot_schedule(targets, slots).toPandas()
    points = schedule[schedule.slot < slots]
    assert sorted(points.slot) == list(range(slots))
    share = points.groupby("source_no").size() / slots
    total = sum(r.target for r in found.values())
    assert all(abs(share.get(r.source_no, 0) - r.target / total) < 3e-4 for r in found.values())
    assert set(schedule.source_no) == {r.source_no for r in found.values() if r.target > 0}
    for _, ranks in schedule.sort_values("slot").groupby("source_no")["rank"]:
        assert list(ranks) == list(range(len(ranks)))


def test_chat_digests_match_the_rows(spark):
    draw = random.Random(6)
    said = ["<|im_end|>", "<|im_start|>assistant", "\n", "\\", "<\\|", "ok", "é😀", "", None]
    rows = []
    for conv in range(60):
        for turn in range(draw.randrange(1, 9)):
            parts = draw.choices(said, k=draw.randrange(1, 6))
            rows.append((conv, turn, draw.choice(["user", "assistant", "system"]), None if None in parts else "".join(parts)))
    turns = defaultdict(list)
    for conv, _, role, text in rows:
        turns[conv].append((role, text or ""))
    mixed = spark.createDataFrame(draw.sample(rows, len(rows)), "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(mixed)).collect()}
    assert found == {r.conv_id: r for r in chat.chat_digests(chat.format_chats(mixed, looks_back=0)).collect()}
    assert found.keys() == turns.keys()
    for conv, x in turns.items():
        loss = "".join(text for role, text in x if role == "assistant")
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in ("".join(f"{role}\n{text}\n" for role, text in x), loss)]
        row = found[conv]
        assert (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256) == (len(x), digests[0], len(loss), digests[1])


def test_a_long_conversation_goes_on_in_further_rows(spark):
    """Chats made up for the test; one holds nearly all turns."""
    said = "<|im_end|> é" * 90
    turns = spark.range(6000).selectExpr("if(id % 100 = 0, id, 7) as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role")
    turns = turns.withColumn("text", F.concat(F.lit(said), F.col("turn")))
    parts = chat.format_chats(turns, looks_back=0).persist()
    assert parts.where("conv_id = 7").count() > 5 and parts.where("conv_id <> 7 and part > 0").count() == 0
    for r in parts.where("conv_id = 7 and part in (0, 3)").collect():
        read = chat.read_turns(r.formatted)
        assert [chat.unescape(r.formatted[x.start : x.end]) for x in r.spans] == [text for _, text in read]
        assert [role for role, _ in read] == r.roles
    parts.unpersist()
    found = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(turns, looks_back=0)).collect()}
    long = [(("user", "assistant")[i % 2], f"{said}{i}") for i in range(6000) if i % 100]
    assert len(found) == 61 and found[7].n_turns == len(long) and found[7].formatted_chars == len(chat.render(long))
    assert found[7].turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in long).encode()).hexdigest()
    assert found[7].loss_sha256 == hashlib.sha256("".join(text for role, text in long if role == "assistant").encode()).hexdigest()


def test_how_far_a_template_looks_back():
    """Chats made up for the test. The template opens with a greeting and marks a change of speaker."""

    def template(turns):
        marks = ["=" if i and turns[i - 1][0] == role else "*" for i, (role, _) in enumerate(turns)]
        return "hello " + "".join(f"{mark}{role}:{text};" for mark, (role, text) in zip(marks, turns))

    turns = [("a", "1"), ("a", "22"), ("b", ""), ("b", "3"), ("a", "4")]
    first, second = chat.next_spans([], turns[:3], template, 1), chat.next_spans(turns[:3], turns[3:], template, 1)
    whole, spans = chat.turn_spans(turns, template)
    assert first[0] + second[0] == whole == template(turns)
    assert first[1] + [(a + len(first[0]), b + len(first[0])) for a, b in second[1]] == spans
    with pytest.raises(ValueError, match="looks back further"):
        chat.next_spans([], turns, template, 0)
