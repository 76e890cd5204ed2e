"""Tokens, pseudonyms, scores and rules, on rows made up for the test."""

from __future__ import annotations

import math
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from airstrata.llm import decontaminate, language_model, line_rules, pseudonyms, quality, sentencepieces, url_rules
from airstrata.llm import text as tx


def test_pieces_equal_the_library(spark):
    model = sentencepieces.read_model()
    library = SentencePieceProcessor(model_proto=model)
    texts = ["", " ", "a  b\n\n c ", "aaaaaaa " * 9, "日本語 ❄ ß\t\r\n", "The theatre, there; " * 300, "ab" * 99, None, "the theatre"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pieces string")
    encoded = sentencepieces.encode(rows, model)
    for row in sentencepieces.decode(encoded, model, text="again").collect():
        assert row.pieces == (None if row.text is None else library.encode(row.text))
        assert row.again == row.text
    assert sentencepieces.encode(rows.limit(0), model).collect() == []


def test_only_pieces_that_end_at_a_letter_are_tried():
    pieces = sentencepieces.Pieces(sentencepieces.read_model())
    for word in ("▁theatre", "▁xqzjunction", "▁日本the", "ing" * 9):
        tail = ""
        for end, letter in enumerate(word, 1):
            tail = pieces._after(tail, letter)
            assert pieces.endings[tail] == tuple(word[k:end] for k in range(end) if word[k:end] in pieces.score)


def test_forgotten_words_are_encoded_again():
    pieces = sentencepieces.Pieces(sentencepieces.read_model())
    first = pieces.encode(["the theatre, there", "日本"])
    pieces.forget()
    assert not pieces.known and not pieces.stays.cache_info().currsize and not any(pieces.endings.values())
    assert pieces.encode(["the theatre, there", "日本"]) == first


def test_words_still_in_use_stay_encoded(monkeypatch):
    monkeypatch.setattr(sentencepieces, "KEPT_WORDS", 3)
    pieces = sentencepieces.Pieces(sentencepieces.read_model())
    pieces.learn({"▁the", "▁theatre", "▁there", "▁a"})
    kept = pieces.known["▁theatre"]
    pieces.learn({"▁theatre", "▁it"})
    assert pieces.known.keys() == {"▁theatre", "▁it"} and pieces.known["▁theatre"] is kept


def test_shared_letters():
    words = sorted(["", "a", "ab", "abc", "abd", "b", "日本", "日本の", "x" * 70, "x" * 71])
    assert sentencepieces.shared_letters(words) == [0, 0, 1, 2, 2, 0, 0, 64, 0, 2]
    assert sentencepieces.shared_letters([]) == []


def test_unigram_states_find_the_best_sum():
    pieces = sentencepieces.Pieces(sentencepieces.read_model(), unigram=True)
    pieces.score = {"a": -1.0, "b": -1.0, "ab": -1.5, "aba": -4.0, "ba": -1.2}
    states: list = [(0.0, "")]
    pieces._unigram_states("abab", 0, states)
    assert states[-1] == (-3.0, "ab")


# numbers, names and tokens below are made up for the test
PERSONAL = [
    "card 4539 1488 0343 6467.", "not a card: 4539148803436468", "call +1 (415) 555-0132 now", "born 1984-02-29 or 31.12.1999, not 2023-02-30",
    "host 10.200.3.4, version 1.2.3.400", "ssn 665-01-0001 and 667-99-9999", "GB82 WEST 1234 5698 7654 32", "mail Jo.Doe7@example.org", "key " + "0af9" * 10,
    "born 12/25/1980", "or 02.29.1984", "(555) 234-5678", "tel.(555)234-5678 24 hours", "1-555-234-5678", "555.234.5678, ask", "020 7946 0958", "(0171) 1234567", "01 23 45 67 89",
]
NOT_PERSONAL = ["02/30/1980", "13/13/1980", "(155) 234-5678", "555-911-5678", "(555) 034-5678", "000 1234 5678", "01 02 03"]


def test_pseudonyms_keep_format_link_and_undo(spark):
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*PERSONAL, *PERSONAL, None, ""])], "doc_id long, text string, n_replaced int")
    out = pseudonyms.pseudonymize(rows, b"key")
    got = {r.doc_id: r for r in out.collect()}
    for i, text in enumerate(PERSONAL):
        new = got[i].text
        assert new == got[i + len(PERSONAL)].text and len(new) == len(text) or "host" in text
        assert (new != text) == (i != 1)
    digits = "".join(c for c in got[0].text if c.isdigit())
    assert pseudonyms.luhn(digits[:-1]) == int(digits[-1])
    assert "2023-02-30" in got[3].text and "1.2.3.400" in got[4].text
    back = {r.doc_id: r.text for r in pseudonyms.pseudonymize(out, b"key", undo=True).collect()}
    assert back == {r.doc_id: r.text for r in rows.collect()}


def test_pseudonyms_of_national_dates_and_phones():
    change, undo = pseudonyms.pseudonymizer(b"key"), pseudonyms.pseudonymizer(b"key", undo=True)
    assert [change(x) for x in NOT_PERSONAL] == [(x, 0) for x in NOT_PERSONAL]
    for i in range(2000):
        for text in (f"{i % 12 + 1:02}/{i % 16 + 13}/{1900 + i % 200}", f"({200 + i % 11}) 555-{i:04}", f"0171 {i:07}", f"4539 1488 {i:04} 646{pseudonyms.luhn(f'45391488{i:04}646')}"):
            new, count = change(text)
            assert undo(new)[0] == text and count == (new != text)
    assert change("(555) 234-5678")[0][1:4] == change("555-234-5678")[0][:3]


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1000])
def test_permutation_is_one_to_one(size):
    images = [pseudonyms.permute(i, size, b"k", "x") for i in range(size)]
    assert sorted(images) == list(range(size))
    assert [pseudonyms.permute(i, size, b"k", "x", undo=True) for i in images] == list(range(size))


def test_quality_on_held_out_documents(spark):
    rng = random.Random(5)
    good, bad = ["river", "stone", "walk", "under", "light"], ["win***", "$$$", "click|", "free%%"]
    rows = [(i, " ".join(rng.choices(good if i % 3 else bad + good[:2], k=50)), 0.5) for i in range(300)] + [(999, None, 0.5), (None, "", 0.5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(7, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score(documents, quality.train(documents, labels)).collect()}
    assert all((got[i] > 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert 0 < got[999] < 1 and got[999] == got[None]
    assert quality.train(documents, labels.limit(0)).score(documents.select("text").toArrow().column(0)).min() > 0


def test_contamination_finds_copies_and_edits(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [[word() for _ in range(30)] for _ in range(5)]
    filler = lambda: [word() for _ in range(200)]
    edited = [x if k % 6 else word() for k, x in enumerate(items[1])]
    texts = {0: filler(), 1: filler() + items[0] + filler(), 2: edited, 3: [x.upper() + "," for x in items[2]], 4: items[3][:6] + filler()}
    documents = spark.createDataFrame([*((i, " ".join(t)) for i, t in texts.items()), (8, None), (9, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (7, None), (8, "")], "item_id long, text string")
    got = decontaminate.contaminated(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 0), (2, 1), (3, 2)}
    assert decontaminate.contaminated(documents, benchmark.limit(0)).collect() == []


def test_a_finished_search_holds_no_tables():
    items = SimpleNamespace(value=decontaminate.items_of([1], ["one two three four five six"]))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["zero one two three four five six"]})
    assert sum(b.num_rows for b in decontaminate._frequencies(items)(iter([batch])))
    assert all(len(table) == 1 for table in tx._powers.values())


def test_contamination_finds_items_copied_often(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    item, half, stock = ([word() for _ in range(30)] for _ in range(3))
    filler = lambda: [word() for _ in range(50)]
    texts = [filler() + item + filler() for _ in range(40)] + [[x if k % 4 else word() for k, x in enumerate(item)]]
    texts += [filler() + half[:18] for _ in range(40)] + [stock[:4] + filler() for _ in range(40)] + [stock]
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate((item, half, stock))], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.contaminated(documents, benchmark).collect()}
    assert got == {*((i, 0) for i in range(41)), *((i, 1) for i in range(41, 81)), (121, 2)}


def test_language_model_base_and_order(spark):
    texts = ["the cat sat", "The dog sat", "the cat ran", None, "", "zyx wvu"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score(rows, "doc_id < 4").collect()}
    counts, total, distinct = {"the": 3, "cat": 2, "sat": 2, "dog": 1, "ran": 1, "": 4}, 13, 6
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), ""]
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert got[i].base_score == pytest.approx(base)
    assert got[5].score < got[0].score < got[4].score < 0


def test_language_model_contexts_reach_into_the_words_before():
    texts = ["A be  sea\tdeep", "", " x", "i o u a e end", "é longer words"]
    tokens, _, row = language_model._tokens(next(tx.pieces(pa.array(texts))))
    places, owner = language_model._heads(tokens)
    expected = []
    for i, text in enumerate(texts):
        so_far = bytes(5)
        for word in [*text.lower().split(), ""]:
            for done, byte in enumerate(word.encode() + b"\0"):
                if done < language_model.HEAD:
                    expected.append((i, int.from_bytes(so_far[-5:], "big") | byte << 40 | done << 48))
                so_far += bytes([byte])
    assert sorted(zip(row[owner].tolist(), places.tolist())) == sorted(expected)


def test_language_model_knows_which_word_follows(spark):
    # Made-up texts: "fox" only ever follows "red", "cat" only "blue".
    rows = [(i, ("red fox " if i % 2 else "blue cat ") + "abcdefgh"[i % 8]) for i in range(80)] + [(100, "red fox"), (101, "red cat"), (102, "blue cat"), (103, "blue fox")]
    got = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 100").collect()}
    assert got[100] > got[101] and got[102] > got[103]


def test_language_model_scores_rare_and_frequent_words_alike(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé", k=rng.randrange(1, 6))) for _ in range(60)]
    rows = spark.createDataFrame([(i, " ".join(rng.choices(words, k=50))) for i in range(40)], "doc_id long, text string")
    scores = []
    for limit in (200_000, 3):
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", limit)
        scores.append({r.doc_id: (r.score, r.base_score, r.n_known) for r in language_model.score(rows, "doc_id < 30").collect()})
    assert all(scores[0][i] == pytest.approx(scores[1][i], abs=1e-6) for i in range(40))


def test_language_model_learns_from_very_frequent_words(spark):
    words = spark.createDataFrame([(b"a", 1), (b"b", 2**26)], "word binary, n long")
    often, once, unseen = language_model.train(words, 1)().score([b"b", b"a", b"~~"])
    assert unseen < once < often < 0


def test_line_rules(spark):
    menu = "home news about contact imprint terms"
    rows = [(i, f"{menu}\n{' '.join(c * (i + 1) for c in 'abcdefghi')}", "a") for i in range(30)]
    rows += [(100, f"{menu}\n{menu} more\nshort own line", "a"), (101, "a b c d e " * 9, "b"), (102, None, None), (103, f"{menu} x y z w v", "b")]
    got = {r.doc_id: r for r in line_rules.line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].kept and got[i].n_removed_words == 6 and menu not in got[i].clean_text for i in range(30))
    assert got[101].base_failed and got[101].n_repeat_words == 45 and not got[102].kept and got[102].n_words == 0
    assert got[103].kept and got[103].n_removed_words == 0


def test_common_lines_of_a_large_host(spark):
    menu = "home news about contact imprint terms"
    rows = [(i, f"{menu}\n{chr(97 + i % 26) * (i + 1)} own" if i < 30 else f"{chr(97 + i % 26) * (i % 99 + 1)} {chr(97 + i // 99)} text", "a") for i in range(4000)]
    got = line_rules.common_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [r.n_removed for r in got] == [6] * 30


def test_url_rules(spark):
    urls = ["http://a.example.net/en/1", "http://example.net/fr/1", "http://x.org/fr/?a=1", "https://EXAMPLE.com/de/", "http://notnet/x", "http://net", None, "nothing", "http://b.net/#x"]
    rows = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls)], "page_id long, url string, prediction string")
    got = {r.page_id: r for r in url_rules.filter_urls(rows).collect()}
    assert [got[i].rule for i in range(9)] == ["example.net/en/", "net/", "org/fr/", "example.com/de/", None, None, None, None, "net/"]
    assert [got[i].verdict for i in (0, 1, 2, 3, 8)] == ["allow", "block", "allow", "block", "block"]
    assert (got[3].host, got[3].path, got[6].host, got[7].path) == ("example.com", "/de/", "", "")


def test_pseudonyms_link_a_value_across_formats():
    # made-up dates and numbers
    change = pseudonyms.pseudonymizer(b"key")
    undo = pseudonyms.pseudonymizer(b"key", undo=True)

    def digits(text: str) -> str:
        return "".join(c for c in text if c.isdigit())

    for year, month, day in ((1980, 12, 25), (2004, 3, 31), (1999, 7, 4)):
        iso, german = change(f"{year}-{month:02}-{day:02}")[0], change(f"{day:02}.{month:02}.{year}")[0]
        assert iso.split("-") == german.split(".")[::-1]
        if day > 12:
            american = change(f"{month:02}/{day:02}/{year}")[0].split("/")
            assert iso.split("-") == [american[2], american[0], american[1]]
    assert digits(change("+1 415 555 0132")[0]) == "1" + digits(change("(415) 555-0132")[0])
    for text in ("+1 415 555 0132", "+1 155 555 0132", "+49 171 1234567"):
        assert change(text)[0] != text and undo(change(text)[0])[0] == text


def test_url_filter_keeps_columns(spark):
    urls = [(i, f"https://{host}/a{i}", "d", "s", "old") for i, host in enumerate(["x.net", "example.org", "y.com"] * 9)]
    rows = spark.createDataFrame([*urls, (99, None, None, None, None)], "page_id long, url string, depth string, suffix string, verdict string")
    out = url_rules.filter_urls(rows).collect()
    assert len(out) == 28 and {(r.depth, r.suffix) for r in out} == {("d", "s"), (None, None)}
    assert {r.verdict for r in out if r.url and ".net" in r.url} == {"block"}
    assert out[0].__fields__ == ["page_id", "url", "depth", "suffix", "host", "path", "rule", "block_score", "verdict"]
