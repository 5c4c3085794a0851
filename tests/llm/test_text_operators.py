"""Text operators against plain Python versions, on rows made up for the tests: chats, credentials and junk are invented."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kiln.llm import chat, licenses, mixing, near_copies, packing, secrets, top_scores, url_rules
from kiln.llm.components import connected_components
from kiln.llm.differencing import partition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n: int, seed: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 512), min_size=1, max_size=60), st.integers(1, 12))
def test_differencing_fills_parts_evenly(sizes, k):
    part = partition(np.array(sizes), k)
    sums = np.bincount(part, sizes, k)
    assert part.min() >= 0 and part.max() < k and sums.max() - sums.min() <= max(sizes)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aZéÀİß'sdt 9½.!?<|>\n\x1c\u3000中\u0301"), max_size=40))
def test_word_by_word_ids_are_the_tokenizers(text):
    assert encoder().encode(text.encode()) == encoder().whole(text)


def encoder(made: list = []) -> packing.WordEncoder:
    if not made:
        with open(tokenizer(), encoding="utf-8") as file:
            made.append(packing.WordEncoder(file.read()))
    return made[0]


def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_any_tokenizer_gives_its_own_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.path.dirname(tokenizer()), "byte_bpe_50k.json")
    cased = Tokenizer.from_file(path)
    cased.enable_truncation(5)
    other = packing.WordEncoder(cased.to_str())
    text = "Two  Words,\n don't x9 É " * 20
    assert encoder().by_word and not other.by_word
    assert list(np.frombuffer(other.encode(text.encode()), "<u4")) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_the_documents_back(spark):
    texts = [None, "", "<|endoftext|> Hello", "one two", "one two", " ".join(words(9000, 1)), *(" ".join(words(n, n)) for n in range(1, 400, 7))]
    docs = spark.createDataFrame([(i, x, "z") for i, x in enumerate(texts)], "doc_id long, text string, length string")
    pieces = packing.pack(docs, tokenizer()).toPandas()
    for i, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = b"".join(rows.token_ids)
        assert ids == encoder().whole(texts[i] or "") + b"\x01\0\0\0"
        assert (rows.start == rows.length.cumsum() - rows.length).all() and (rows.doc_tokens * 4 == len(ids)).all()
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows.offset == rows.length.cumsum() - rows.length).all() and rows.length.sum() <= packing.WINDOW
    assert pieces.doc_id.nunique() == len(texts)
    assert packing.pack(docs.limit(0), tokenizer()).count() == 0


def linked_groups(texts: dict, similarity: int = 85) -> dict:
    sets, parent = {}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, text in texts.items():
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
        for j in sets:
            if j != i and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]) > 0:
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.mark.parametrize("tile", [near_copies.TILE, 16])
def test_near_copies_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_copies, "TILE", tile)
    rng = np.random.default_rng(3)
    base, texts = words(150, 5), {}
    for i in range(120):  # edits of one text, on both sides of the threshold
        text = list(base)
        for at in rng.integers(0, 150, rng.integers(0, 7)):
            text[at] = f"x{rng.integers(0, 3)}"
        texts[i] = " ".join(text)
    texts |= {200: None, 201: "", 202: " \n", 203: "Two words", 204: "two WORDS", 205: "a b c d e", 206: "a b c d e", 207: " ".join(words(30_000, 9))}
    texts |= {300 + i: " ".join(words(60, 100 + i)) for i in range(20)}
    docs = spark.createDataFrame([(i, x, "s") for i, x in texts.items()], "doc_id long, text string, same string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert found == linked_groups(texts)
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_similarity_decides_what_is_linked(spark, scratch):
    base, texts = words(104, 6), {}
    for i, edits in enumerate([(), (50,), (20, 80), (0, 20, 80)]):  # 100 shingles, of which an edit changes up to five
        texts[i] = " ".join(f"x{i}" if at in edits else x for at, x in enumerate(base))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for similarity, kept in ((80, 1), (85, 3)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, similarity=similarity).collect()}
        assert found == linked_groups(texts, similarity)
        assert near_copies.keep_one_of_each(docs, similarity=similarity).count() == len({x for _, x in found.values()}) == kept


def test_components_of_chains_and_stars(spark):
    pairs = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (200, 201), (None, 3)]
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}


def test_secrets_are_scanned_once_and_masked(spark, scratch):
    token = "token:secret:12345678 😀 token='abcdefgh1' x"
    texts = [token, token, "AKIA" + "B" * 12, None, "", "deadbeef" * 4 + " plain", "Api_Key = short", "a" * 31]
    docs = spark.createDataFrame([(i, x, "b") for i, x in enumerate(texts)], "doc_id long, text string, blob string")
    ledger = secrets.scan_unseen(docs).cache()
    assert ledger.count() == 6  # the copy is no text of its own, nor is the null text
    assert secrets.scan_unseen(docs, ledger).count() == 0
    assert secrets.scan_unseen(docs, ledger, rules=secrets.BASE_RULES).count() == 6
    spans = {r.doc_id: [(x.kind, x.start, x.end) for x in r.spans or []] for r in secrets.secrets_by_path(docs, ledger).collect()}
    assert spans == {0: [("assign", 24, 40)], 1: [("assign", 24, 40)], 2: [("access", 0, 16)], 3: [], 4: [], 5: [("hex", 0, 32)], 6: [], 7: []}
    masked = {r.doc_id: (r.text, r.blob) for r in secrets.mask_secrets(docs, ledger).collect()}
    assert masked[0] == ("token:secret:12345678 😀 [secret]' x", "b") and masked[5][0] == "[secret] plain" and masked[3][0] is None


def test_private_keys_are_masked_whole(spark, scratch):
    # These keys are made up for the test.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = "\n".join(["MIIEabcd+/12" * 5] * 20_000 + ["Qw=="])
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    cases = {
        f"a {begin}\n{lines}\n{end} b": "a [secret] b",
        f"a {begin}\n{headers}{lines}\n{end}\nb": "a [secret]\nb",
        f"a {begin}\n{lines}\nSome words follow.": "a [secret]\nSome words follow.",
        f"a {begin}\n{headers}{lines}": "a [secret]",
        f"{begin}\n{lines}\nand more\n{begin}\n{lines}\n{end}.": "[secret]\nand more\n[secret].",
        f'"{begin}\\nMIIEabcd1234\\nQw==\\n"': '"[secret]\\n"',
        f"The line {begin} starts a key.": "The line [secret] starts a key.",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs, secrets.scan_unseen(docs)).collect()}
    assert [masked[i] for i in range(len(cases))] == list(cases.values())


def test_mix_meets_its_targets(spark, scratch):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 90))), ["a", "b", "c", None][min(3, i % 9 // 2)], 1) for i in range(900)] + [(900, None, "b", 1), (901, "w " * 20_000, "d", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mix = mixing.schedule_mix(docs, block=64).collect()
    assert len(mix) == len(rows) and all(r.taken <= 2 * r["size"] for r in mix)
    assert all(sum(x.length for x in r.pieces) == r.taken for r in mix)
    source, taken, target = {r[0]: r[2] for r in rows}, Counter(), {}
    for r in mix:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in mix))
    assert sorted(map(repr, mix)) == sorted(map(repr, mixing.schedule_mix(docs, block=64).collect()))
    assert mixing.take_mix(docs).columns == docs.columns and mixing.schedule_mix(docs.limit(0)).count() == 0


def test_search_matches_all_scores(spark, scratch):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8)]) for i in range(300)] + [(300 + i, [0.5] * 8) for i in range(40)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (0, rows[0][1])]
    vectors = top_scores.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).cache()
    found = defaultdict(list)
    for r in sorted(top_scores.search(top_scores.build_index(vectors).cache(), vectors.where("id % 20 = 0"), 20).collect(), key=lambda r: r["rank"]):
        found[r.query_id].append((-r.score, r.vec_id))
    whole = {i: np.floor(64 * np.array(x, np.float32).astype(float)).astype(int) for i, x in rows}
    assert found == {q: sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20] for q in whole if q % 20 == 0}


def test_longest_rule_judges_a_url(spark):
    urls = ["http://WWW.Example.COM/en/x?y", "http://example.com", "x", None, None, "http://net/es/", "a://b.net/fr", "a://x.example.com/en/#", "a://notexample.com/en/", "a://com/?/en/"]
    pages = spark.createDataFrame([(i // 2, x) for i, x in enumerate(urls)] + [(0, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string")

    def plain(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in url_rules.PAGE_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    assert Counter(map(tuple, url_rules.judge_urls(pages, rules).drop("address_verdict").collect())) == Counter((r.page_id, *plain(r.url)) for r in pages.collect())


def test_license_rules_suppress_what_they_cover():
    scan = licenses.LicenseScanner()
    found = scan_text(scan, "x GNU General\nPublic-License, version 3; see SPDX-License-Identifier: MIT. CC BY")
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (14, 2, 1, 12)
    assert (found["base_labels"], found["labels"], found["score"]) == ("cc-by,gpl", "cc-by,gpl,gpl-3.0,mit", 1.0)
    assert scan_text(scan, "summit license emit licenses mit licenseé")["labels"] == ""
    assert scan(None)["n_words"] == 0 and len(licenses.signatures()) > 200


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"), ("CC-BY-SA-3.0", "cc-by,cc-by-sa-3.0"), ("CC BY-NC-ND", "cc-by,cc-by-nc-nd"),
    ("CC BY 4.0", "cc-by,cc-by-4.0"), ("CC BY", "cc-by"), ("the PSF license", "python-2.0"), ("PNG Reference Library License", "libpng"),
])
def test_short_license_names_are_known(text, labels):
    assert scan_text(licenses.LicenseScanner(), text)["labels"] == labels


def scan_text(scan: licenses.LicenseScanner, text: str) -> dict:
    import pyarrow as pa

    return scan(pa.py_buffer(text.encode()))


SAID = st.lists(
    st.sampled_from(["<", "|", "\\", "<|im_end|>", "<|im_start|>", "\n", "%0A", "é", " a"]), max_size=8
).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(SAID, SAID), max_size=5))
def test_formatted_turns_read_back(turns):
    formatted, spans = chat.turn_spans(turns, chat.render)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for _, text in turns]


def test_a_template_that_rewrites_history_is_found(spark):
    def last_only(turns):
        return "".join(f"[{role}]{text if i == len(turns) - 1 else '...'}\n" for i, (role, text) in enumerate(turns))

    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "assistant", None), (3, None, None, "late"), (3, 0, "user", "x"), (3, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.rewrites_history for r in chat.format_chats(turns, last_only).collect()} == {1: True, 2: False, 3: True}
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.chat_digests(chat.format_chats(turns)).collect()}
    assert digests == {1: (2, 3), 2: (1, 0), 3: (3, 0)}


def test_a_later_run_scans_only_new_texts(spark, scratch):
    # Made-up credentials, as the scan would meet them.
    first = spark.createDataFrame([(1, "token = abcdefgh1234"), (2, "nothing here"), (3, None)], "doc_id long, text string")
    folder = f"{scratch}/ledger"
    assert secrets.update_ledger(first, folder).count() == 3
    second = first.unionByName(spark.createDataFrame([(4, "password: qwertyuiop"), (5, "nothing here")], "doc_id long, text string"))
    ledger = secrets.update_ledger(second, folder)
    assert ledger.count() == 4 and ledger.select("blob").distinct().count() == 4
    assert {r.doc_id for r in secrets.secrets_by_path(second, ledger).where("spans is not null").collect()} == {1, 4}
    spark.conf.set(secrets.LEDGER_CONF, folder)
    try:
        assert secrets.update_ledger(second).count() == 4
    finally:
        spark.conf.unset(secrets.LEDGER_CONF)


def test_other_spellings_of_a_listed_address_are_blocked(spark, scratch):
    spellings = {
        "http://example.com:80/en/": "block", "http://example.com./en/": "block", "http://u:p@example.com/en/x": "block", "http://example.com/%65n/": "block",
        "http://www.example.com:8080/en/": "allow", "http://example.com/100%/en/": "allow", "http://shop.net:443/%66r/a+b": "block", "http://shop.net": "allow",
    }
    rules = spark.createDataFrame(url_rules.PAGE_RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(spellings)], "page_id long, url string")
    judged = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert [judged[i].address_verdict for i in range(len(spellings))] == list(spellings.values())
    assert judged[0].host == "example.com:80" and judged[0].rule is None and judged[0].verdict == "block"
    assert judged[3].path == "/%65n/" and judged[3].rule == "com/" and judged[3].verdict == "allow"
