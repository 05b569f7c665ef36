"""Quality rules, personal data, archives and chats against plain Python on odd texts."""

from __future__ import annotations

import re
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

from pyspark.sql import functions as F

from moodring.llm import chat, personal_data, quality_rules, warc

#: Made-up texts, with invented personal data.
TEXTS = [
    None, "", " \n\t", "a", "a b c a b c", "x\nx\n\nx y\nx", "the cat the cat the cat sat", "é ü\x0bñ # $ <>|" * 3, "w " * 5000,
    "mail a@b_c@d.e or x@y.z.w1 not foo@bar", "1.2.3.4.5.6.7.8 300.1.1.1 1.1.1.300", "+1 (499) 555-6503, +12 + 4 4111 1111 1111 1111",
    "é 4111111111111111 ñ a@b.cc 41111111111111110000", "9" * 20000, "1." * 3000,
]
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def table(spark, texts=TEXTS):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_rule_measurements(spark):
    rows = {r.doc_id: r for r in quality_rules.rule_ledger(table(spark)).collect()}
    for i, text in enumerate(t or "" for t in TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(repeated))
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == want


def test_windows_that_share_a_hash_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "_window_hash", lambda words: F.lit(7))
    texts = ["a b c x d e f y a b c z d e f", "a b c d e f"]
    assert [r.n_repeat_words for r in quality_rules.rule_ledger(table(spark, texts)).orderBy("doc_id").collect()] == [12, 0]


def test_columns_named_like_helpers_stay(spark):
    docs = table(spark, ["call +1 499 555-6503", "a b c"]).withColumns({c: F.lit("mine") for c in ("_words", "_lines", "_sorted", "_digest", "_found")})
    for found in (quality_rules.rule_ledger(docs), personal_data.find_personal_data(docs)):
        assert [(r._words, r._lines, r._sorted, r._digest, r._found) for r in found.collect()] == [("mine",) * 5] * 2


def test_ablation_counts_what_only_one_rule_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (2,), (3,), (1,), (4,)], "failures int")
    found = {r.rule: (r.failed, r.only_this) for r in quality_rules.ablation(ledger, "v1").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (2, 1)}
    assert [r.k for r in ledger.select(quality_rules.passes("v1").alias("k")).collect()] == [True, False, False, False, False, True]


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def exact(text):
    out = []
    for kind, pattern in enumerate(BASE.values()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if ((kind == 1 and any(int(p) > 255 for p in match[0].split("."))) or (kind == 2 and not (12 <= len(digits) <= 19 and luhn(digits)))
                    or (kind == 3 and not 9 <= len(digits) <= 15)):
                continue
            out.append((match.start(), kind, match.end()))
    return sorted(out)


def test_exact_personal_data(spark):
    for row in personal_data.find_personal_data(table(spark)).collect():
        assert [tuple(s) for s in row.exact] == exact(row.text)


def test_context_reveals_numbers_that_miss_the_exact_form(spark):
    texts = [f"please phone me +1 (555) {i + 100}-4567 soon" for i in range(12)] + ["so phone me 555-0100 soon", "about 5550100 people"]
    found = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).withColumn(
        "clean", personal_data.redacted(F.col("text"), F.col("spans"))).collect()}
    assert found[12].clean == "so phone me [phone] soon" and not found[12].exact
    assert found[13].clean == texts[13]


def redact(spark, texts):
    rows = personal_data.find_personal_data(table(spark, texts)).withColumn("clean", personal_data.redacted(F.col("text"), F.col("spans"))).collect()
    return [r.clean for r in sorted(rows, key=lambda r: r.doc_id)]


def test_contexts_reach_over_earlier_matches(spark):
    """Made-up contact lists."""
    seeds = [f"Phone: 5550{i + 100} Fax: +1 (555) {i + 100}-4567 end" for i in range(12)]
    assert redact(spark, [*seeds, "Phone: 5550100 Fax: 5550101"])[-1] == "Phone: 5550100 Fax: [phone]"
    many = "x 5550100 " * 300  # more matches than are gathered together
    assert redact(spark, [*seeds, many + "Phone: 5550100 Fax: 5550101"])[-1] == many + "Phone: 5550100 Fax: [phone]"


def test_long_words_of_a_context_count_whole(spark):
    """Made-up addresses that end alike but introduce different things."""
    url = lambda host: f"http://{host}.example/" + "path/" * 15
    seeds = [f"see {url('phones')} +1 (555) {i + 100}-4567 end" for i in range(12)]
    assert redact(spark, [*seeds, f"see {url('phones')} 5550100", f"see {url('orders')} 5550100", f"a 77777 see {url('phones')} 5550100"])[12:] == [
        f"see {url('phones')} [phone]", f"see {url('orders')} 5550100", f"a 77777 see {url('phones')} [phone]"]
    assert redact(spark, ["x" * 300_000 + " 5550100 " + "1.1.1.1a" * 2000])[0].startswith("x" * 300_000 + " 5550100 ")


def test_candidates_that_touch_exact_matches_stay_apart(spark):
    """Made-up numbers before, over and behind exact ones; none is found twice."""
    seeds = [f"please phone me +1 (555) {i + 100}-4567 soon" for i in range(60)]
    found = personal_data.find_personal_data(table(spark, [*seeds, "phone me 4111 1111 1111 1111 phone me 5550100 phone me +1 (555) 100-4567"])).where("doc_id = 60").first()
    assert [(s.start, s.end) for s in found.spans] == [(9, 28), (38, 45), (55, 72)] and len(found.exact) == 2


def test_numbers_in_groups_are_found_whole(spark):
    """Made-up numbers in the forms that people write."""
    seeds = [f"please phone me +1 (555) {i + 100}-4567 soon" for i in range(60)]
    numbers = ["0151 234 567", "4111 1111 1111 1112", "(555) 010-0199", "(555)010.0199", "0(151) 234-567", "555-0100", "5550100"]
    assert redact(spark, seeds + [f"so phone me {n} soon" for n in numbers])[60:] == ["so phone me [phone] soon"] * len(numbers)
    beside = ["phone me 0151 234 567 10.0.0.1", "phone me 0151 234 567 (4111 1111 1111 1111)", "phone me 0151 234 567 1a@b.cc", "phone me 12 345abc"]
    assert redact(spark, seeds + beside)[60:] == ["phone me [phone] [ip]", "phone me [phone] ([card])", "phone me [phone] [email]", "phone me 12 345abc"]


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ b%", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (None, "u", "<p>é</p>"), (5, "http://long", "0123456789é" * 20000), (6, "x", "WARC/1.1\r\n\r\n\r\n")]
    pages_table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(pages_table)).collect()
    assert warc.read_archives(warc.write_archives(pages_table.limit(0))).count() == 0
    assert sum(c.page_id == 5 for c in chunks) > 1
    last = {c.page_id: c for c in chunks if c.is_last}
    assert {p: (c.record_type, c.refers_to) for p, c in last.items()} == {
        3: ("revisit", 1), 1: ("response", None), 2: ("response", None), 4: ("revisit", 2), None: ("response", None),
        5: ("response", None), 6: ("response", None)}
    for page_id, url, html in pages:
        payload = (html or "").encode()
        assert last[page_id].url == url
        assert last[page_id].declared_digest == b32encode(sha1(payload).digest()).decode() and last[page_id].declared_bytes == len(payload)
        if last[page_id].record_type == "response":
            assert b"".join(c.data for c in sorted((c for c in chunks if c.page_id == page_id), key=lambda c: c.chunk)) == payload
            assert last[page_id].payload_digest == last[page_id].declared_digest


def test_chat_events_fold_and_render_reversibly(spark):
    """Made-up chat whose texts contain a template's control strings."""
    control = "</s>[INST] ok [/INST] <|end|><|turn|>user<|text|> <\\|"
    events = [(1, 1, "message", "user", control, None), (1, 2, "message", "assistant", "Hel", None), (1, 3, "delta", "assistant", "lo", None),
              (1, 4, "edit", "user", "hi" + control, 0), (1, 5, "regenerate", "assistant", "Bye", 1), (1, 6, "delta", None, None, 1), (2, 1, "delta", None, "x", None)]
    rows = {r.conv_id: r for r in chat.format_chats(spark.createDataFrame(events, "conv_id long, seq long, kind string, role string, text string, target int")).collect()}
    assert chat.parse(rows[1].formatted) == [("user", "hi" + control), ("assistant", "Bye")]
    assert [rows[1].formatted[s.start:s.end] for s in rows[1].loss_mask] == ["Bye"]
    assert chat.parse(rows[2].formatted) == [("", "x")] and chat.parse("") == []
    assert not any(mark in chat.escape(control) for mark in ("</s>", "[INST]", "[/INST]", "<|"))


def test_streamed_conversations_are_rebuilt_whole(spark):
    """Made-up turns, some longer than one delta, with ties and missing values."""
    long = "é</s>[INST] " * 90
    rows = [(1, 2, "assistant", long), (1, 1, "user", "x" * 200), (1, 3, "assistant", None), (1, 3, None, "tie"), (1, 3, "assistant", None), (2, None, "user", ""), (None, 1, "assistant", "a")]
    log = chat.streamed_events(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert log.where("kind = 'delta'").count() > len(rows)
    found = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(log)).collect()}
    for conv_id in (1, 2, None):
        turns = sorted((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert found[conv_id].n_turns == len(turns)
        assert found[conv_id].turns_sha256 == sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
