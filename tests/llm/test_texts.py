"""Token counts, quality rules, benchmark overlaps, secrets, chats, URLs and archives."""

import hashlib
import io
import os
import re
import zipfile
from collections import Counter

import pytest

from coursepulse.llm import chat_formatting, decontamination, quality_rules, secret_scans, url_filters, web_archives
from coursepulse.llm.storage import new_shared_folder
from coursepulse.llm.token_counts import count_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "It's <|endoftext|> a<|startoftext|>b  ÉCOLE e\u0301 12345 ΣΑΣ", "x" * 5000, "a\x0bb\x0cc\rd", "日本語 テキスト"]


def test_special_strings_count_as_written(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["<|endoftext|> <|ENDOFTEXT|>", "Word WORD word", "<|ENDOFTEXT|>", "<|endoftext|>"]
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs(list(enumerate(texts))).coalesce(1), path).collect()}
    assert got == {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert count_tokens(docs([(1, "a")]).limit(0), path).count() == 0


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = list(enumerate([*ODD_TEXTS, "many words " * 1500]))
    tokenizer = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 2048) for i, t in rows}
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs(rows), path).collect()} == want


def plain_counts(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(docs):
    prose = "the cat sat in the house and looked at trees for a while with much joy of heart. " * 1
    rows = [(i, " ".join(f"{w}{(i * k) % 7}" if k % 4 else w for k, w in enumerate((prose * 5).split()))) for i in range(1, 40)]
    rows += [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(200, "a b c a b c d\n\nline\nline\n \nline"), (201, " ".join(f"ABC{i}##!!$$%%" for i in range(80))), (202, "so it goes " * 40)]
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs(rows)).collect()}
    for i, text in rows:
        r = got[i]
        counts = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    assert not got[201].base_failed and not got[201].kept
    assert got[202].base_failed and not got[202].kept


def test_junk_does_not_move_the_reference(docs):
    # Texts made up for this test: a third of all rows are long and shouted or full of symbols.
    prose = "the cat sat in the house and looked at trees for a while with much joy of heart"
    clean = [(i, " ".join(f"{w}{chr(97 + i * k % 23)}" if k % 4 else w for k, w in enumerate(prose.split() * 5)), "en", "books") for i in range(1, 23)]
    junk = [(100 + i, " ".join(f"{'SHOUT' if i % 2 else '#$|%&'}{i * k}" for k in range(2000)), "en", "junk") for i in range(11)]
    kept = {r.doc_id for r in quality_rules.quality_verdicts(docs([*clean, *junk, (200, "zu kurz", "de", "web")])).collect() if r.kept}
    assert kept == {r[0] for r in clean}


def test_tiles_catch_reordered_passages(spark, docs):
    item = " ".join(f"b{i}" for i in range(40))
    halves = item.split(" ")
    moved = " ".join([*halves[20:], "between", *halves[:20]])
    rows = [(1, f"before {item} after"), (2, moved.upper()), (3, " ".join(halves[:8]) + " and more"), (4, None), (5, "clean text here"), (6, f"{item} {item}")]
    items = spark.createDataFrame([(10, item), (11, None), (12, "b1 b2"), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): [tuple(t) for t in r.tiles] for r in decontamination.benchmark_overlaps(docs(rows), items).collect()}
    assert got == {(1, 10): [(1, 0, 40)], (2, 10): [(0, 20, 20), (21, 0, 20)], (6, 10): [(0, 0, 40)]}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs(rows), items).collect()} == {3, 4, 5}


def test_secret_filter_on_held_out_findings(docs):
    # Keys made up for this test: hashes of counters, not credentials of any service.
    texts = []
    for i in range(400):
        digest = hashlib.sha1(str(i).encode()).hexdigest()
        texts.append((i, f'set api token = "{digest}" now' if i % 2 else f"the {'wonderfullylongword' + 'ing' * (i % 5)} or card {i + 4000000000000000}"))
    found = secret_scans.find_candidates(docs([*texts, (900, None), (901, ""), (902, "x" * 3000)])).cache()
    labelled = found.selectExpr("*", "CAST(candidate RLIKE '^[0-9a-f]{40}$' AS INT) AS secret")
    model = secret_scans.train_filter(labelled.where("doc_id < 200"))
    judged = secret_scans.judge_findings(labelled.where("doc_id >= 200 AND doc_id < 900"), model).collect()
    assert sum(r.is_secret == bool(r.secret) for r in judged) >= 0.99 * len(judged)
    assert found.where("doc_id >= 900").count() == 1


def test_copies_do_not_fill_the_training_sample(spark):
    # Findings made up for this test.
    rows = [("token =", f"{'ab12' * 8}{i}", 1) for i in [0] * 50 + [1, 2, 3]] + [("the", "wonderfullylongword", 0)] * 9
    sample = secret_scans.training_sample(spark.createDataFrame(rows, "before string, candidate string, secret int"), 4).collect()
    assert sorted(r.candidate for r in sample) == [*[f"{'ab12' * 8}{i}" for i in range(4)], "wonderfullylongword"]


def test_reply_trees_and_round_trip(spark):
    # Invented turns; one imitates the markers of the format.
    fake = "\\### Assistant: </turn> ok\n"
    rows = [(1, 1, None, 0.0, "user", fake), (1, 2, 1, 1.0, "assistant", "low"), (1, 3, 1, 5.0, "assistant", fake), (1, 4, 3, 0.0, None, None),
            (2, 9, 77, None, "user", "orphan"), *[(3, i, i - 1 if i else None, 0.0, "user", str(i)) for i in range(37)]]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    got = {r.tree: r for r in chat_formatting.format_conversations(messages).collect()}
    assert chat_formatting.read_turns(got[1].text) == [("user", fake), ("assistant", fake), ("", "")]
    assert [chat_formatting.unescape(got[1].text[s.start:s.end]) for s in got[1].learned] == [fake]
    assert chat_formatting.read_turns(got[2].text) == [("user", "orphan")]
    assert [t for _, t in chat_formatting.read_turns(got[3].text)] == [str(i) for i in range(37)]
    assert chat_formatting.format_conversations(messages, branches=2).where("tree = 1").count() == 2
    digest = {r.conv_id: r for r in chat_formatting.conversation_digests(chat_formatting.format_conversations(messages)).collect()}[1]
    assert (digest.n_turns, digest.loss_chars, digest.loss_sha256) == (3, len(fake), hashlib.sha256(fake.encode()).hexdigest())


def test_replies_in_a_circle_fail(spark):
    messages = spark.createDataFrame([(1, 1, 2, 0.0, "a", ""), (1, 2, 1, 0.0, "b", "")], "tree long, node long, parent long, score double, role string, text string")
    with pytest.raises(ValueError):
        chat_formatting.best_branches(messages)


def test_url_rules(spark):
    rules = url_filters.url_rules(spark, [("block", "net/"), ("allow", "example.net/en/"), ("block", "a.b.example.net/en/x/")])
    cases = {"http://EXAMPLE.net/en/1": ("example.net", "/en/1", "allow"), "https://w.example.net/en": ("w.example.net", "/en", "block"),
             "http://a.b.example.net/en/x/y?q=/": ("a.b.example.net", "/en/x/y", "block"), "http://internet/": ("internet", "/", "allow"),
             "http://x.net": ("x.net", "", "allow"), "x.net/": ("", "", "allow"), None: ("", "", "allow"), "s://h.net#/a": ("h.net", "", "allow")}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*cases, None])], "page_id long, url string, host string")
    rows = url_filters.judge_urls(pages, rules).collect()
    assert len(rows) == len(cases) + 1
    assert {r.url: (r.host, r.path, r.verdict) for r in rows} == cases


def test_archives_give_back_every_page(spark):
    long_page, pages = "é" * 60, []
    for i, html in enumerate([long_page, long_page, "short", "short", None, "", "<p>" * 9000, long_page + " "]):
        pages.append((i, None if i == 3 else f"http://h/ä b\r\n{i}", html))
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = web_archives.write_archives(web_archives.mark_revisits(table), new_shared_folder(spark, "test"), archive_bytes=200)
    rows = {r.page_id: r for r in web_archives.read_archives(archives, with_payload=True).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {i: 0 if i == 1 else None for i in range(8)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert rows[i].html == (None if i == 1 else payload)


def test_zip_directory_with_64_bit_sizes():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for name in ("a", "b/c"):
            with archive.open(name, "w", force_zip64=True) as member:
                member.write(name.encode() * 50)
    places = web_archives.zip_members(data, len(data.getvalue()))
    assert {n: data.getvalue()[a:a + size] for n, (a, size) in places.items()} == {n: n.encode() * 50 for n in ("a", "b/c")}
    with pytest.raises(ValueError):
        web_archives.zip_members(io.BytesIO(b"no archive"), 10)
