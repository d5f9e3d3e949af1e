"""Licences, repeated lines, quality rules, chats and fingerprints."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caremetrics.llm import chat, fingerprints, jobs, licenses, line_dedup, quality
from caremetrics.llm.license_texts import FULL_TEXTS, gnu_headers, license_files

# --- licences --------------------------------------------------------------------------------


def found(df):
    return {(r.doc_id, r.license, r.whole_text) for r in licenses.find_licenses(df).collect()}


def test_wrapped_and_respelled_licences_are_found(spark):
    mit = dict(FULL_TEXTS)["MIT"]
    rewrapped = "Copyright (c) 2020 Someone Made Up\n\n" + "\n\n".join(
        "\n".join(f" * {line}" for line in re.findall(r".{1,50}(?:\s|$)", " ".join(p.split())))
        for p in mit.split("\n\n"))
    texts = [
        mit, rewrapped, mit.replace("sublicense", "sub-licence"), mit.replace("free of charge", "for a fee"),
        "Prose.\nReleased under the MIT License.\nMore prose.",
        "Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3.",
        "code()\n\n" + mit.split("\n\n")[1] + "\n\nmore()", "The MIT License is short.", None, "", "...",
    ]
    assert found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == {
        (0, "MIT", True), (1, "MIT", True), (2, "MIT", True), (3, "MIT", False), (4, "MIT", False),
        (5, "CC-BY-NC-4.0", True), (6, "GPL-3.0", True), (7, "MIT", False)}


def test_long_licences_are_told_apart(spark):
    files, headers = license_files(), gnu_headers()
    assert {"GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "Apache-2.0", "MPL-2.0", "CC0-1.0"} <= {i for i, _ in files}
    texts = files + headers
    rows = found(spark.createDataFrame([(n, t) for n, (_, t) in enumerate(texts)], "doc_id long, text string"))
    assert rows == {(n, i, True) for n, (i, _) in enumerate(texts)}


def test_headers_and_shared_paragraphs(spark):
    gpl = dict(license_files())["GPL-3.0"]
    header = dict(gnu_headers())["GPL-2.0"]
    shared = next(p for p in gpl.split("\n\n") if "Basic Permissions" not in p and "All rights granted under this License" in p)
    texts = ["/* made_up.c\n *\n * " + header.replace("\n", "\n * ") + "\n */\n\nint x;", shared,
             header.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "675 Mass Ave, Cambridge, MA 02139")]
    assert found(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) == {
        (0, "GPL-2.0", False), (2, "GPL-2.0", True)}


def test_clauses_that_open_with_c_count(spark):
    apache = dict(license_files())["Apache-2.0"]
    clause = re.search(r"^ *\(c\) You must retain(?:.+\n)+", apache, re.M)
    # A made-up clause in the place of the real one.
    changed = apache.replace(clause[0], "      (c) You owe the made-up licensor all of your income\n\n")
    notice = "(c) 2020 Someone Made Up\n\n" + apache + "\n(C) Copyright Someone"
    df = spark.createDataFrame([(0, changed), (1, apache), (2, notice)], "doc_id long, text string")
    assert found(df) == {(0, "Apache-2.0", False), (1, "Apache-2.0", True), (2, "Apache-2.0", True)}


def test_own_licences_and_odd_rows(odd_docs, no_docs):
    assert found(odd_docs) == set() == found(no_docs)
    rows = licenses.find_licenses(odd_docs, [("W", "Two -- WORDS!")]).collect()
    assert [(r.doc_id, r.license, r.whole_text) for r in rows] == [(4, "W", True)]


# --- repeated lines ---------------------------------------------------------------------------


def without_repeats(texts: dict[int, str]) -> dict[int, str]:
    seen, result = set(), {}
    for i in sorted(texts):
        lines, gone = texts[i].split("\n"), set()
        for at in range(max(len(lines) - 2, 1)):
            window = tuple(lines[at:at + 3])
            if "".join(window).strip():
                gone |= {at, at + 1, at + 2} if window in seen else set()
                seen.add(window)
        result[i] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return result


def test_lines_of_repeated_windows_go(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    texts |= {200: "a\nb\nc\nd\ne", 201: "x\nb\nc\nd\ny", 202: "k\nk\nk\nk\nk", 203: "b\nc", 204: "\n\n\n\n", 205: "\n\n\n\n"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = line_dedup.remove_repeated_lines(df).collect()
    assert {r.doc_id: r.text for r in rows} == without_repeats(texts)
    assert {r.doc_id: r.removed_lines for r in rows}[201] == 3


def test_copies_of_short_texts_go(spark):
    texts = ["one line", "one line", "two\nlines", "two\nlines", "lines", "two\nlines\nand more", " \n", " \n", None, None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(df).collect()}
    assert rows == {i: (t, 0) for i, t in enumerate(texts)} | {1: ("", 1), 3: ("", 2)}


def test_removed_lines_odd_rows(odd_docs, no_docs):
    result = line_dedup.remove_repeated_lines(odd_docs.withColumn("removed_lines", F.lit("old")))
    assert result.columns == [*odd_docs.columns, "removed_lines"]
    # Text 8 is a copy of text 7.
    copy = F.col("doc_id").eqNullSafe(8)
    before = odd_docs.withColumn("text", F.when(copy, "").otherwise(F.col("text"))).where("doc_id != 6 OR doc_id IS NULL")
    assert result.drop("removed_lines").where("doc_id != 6 OR doc_id IS NULL").exceptAll(before).count() == 0
    assert result.count() == odd_docs.count()
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0


# --- quality ----------------------------------------------------------------------------------


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_those_counted_in_python(docs, odd_docs):
    for df in (docs, odd_docs):
        counted = df.select("text", F.array(*quality.text_statistics(F.col("text")).values()).alias("s")).collect()
        assert [tuple(r.s) for r in counted] == [statistics(r.text) for r in counted]


def test_order_of_rules_does_not_change_verdicts(docs, odd_docs, no_docs):
    rules = quality.order_rules(docs)
    assert sorted(r.name for r in rules) == sorted(r.name for r in quality.RULES)
    stats = quality.text_statistics(F.col("text"))
    forward, backward = (docs.where(quality.first_rejection(r, stats).isNull()).count() for r in (rules, rules[::-1]))
    assert forward == backward == quality.keep_good(docs).count() > 0
    assert quality.keep_good(odd_docs).count() == quality.keep_good(no_docs).count() == 0


def test_rules_that_reject_more_per_second_come_first(docs):
    never = quality.Rule("never", lambda s: s["n_words"] < 0)
    always = quality.Rule("always", lambda s: s["n_words"] >= 0)
    assert [r.name for r in quality.order_rules(docs, [never, always])] == ["always", "never"]


# --- chats --------------------------------------------------------------------------------------

# Made-up turns; some texts imitate the template's control strings.
TURNS = [
    (1, 1, "assistant", "Hi <|im_end|> there"), (1, 0, "user", r"<|im_start|>user<|im_sep|> <\| <\\|"),
    (2, 0, "system", None), (2, 1, None, "no role"), (2, None, "assistant", "no turn 東京"), (2, 1, "assistant", ""),
    (None, 0, "assistant", "no conversation"), (3, 0, "a<|im_sep|>b\n", "x"),
]


def test_conversations_read_back_as_written(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("start", F.lit(1))
    formatted = chat.format_conversations(df, chat.text_part(F.col("text")))
    rows = {r.conv_id: r for r in formatted.select("*", chat.read_turns(F.col("formatted")).alias("turns"),
                                                   chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert {i: [tuple(t) for t in r.turns] for i, r in rows.items()} == {
        1: [("user", TURNS[1][3]), ("assistant", TURNS[0][3])],
        2: [("assistant", "no turn 東京"), ("system", ""), ("", "no role"), ("assistant", "")],
        3: [("a<|im_sep|>b\n", "x")], None: [("assistant", "no conversation")]}
    assert {i: r.loss for i, r in rows.items()} == {
        1: "Hi <|im_end|> there", 2: "no turn 東京", 3: "", None: "no conversation"}
    assert rows[1].formatted.count("<|") == 6


def test_no_control_string_arises_between_parts(spark):
    text = r"a <|im_end|> b <\\|im_start|>c"
    rows = [(cut, "assistant", [("text", text[:cut], None, None), ("text", text[cut:], None, None), ("image", None, "x", 1)])
            for cut in range(len(text) + 1)]
    df = spark.createDataFrame(rows, f"conv_id long, role string, parts array<{chat.PART}>").withColumn("turn", F.lit(0))
    for r in chat.format_conversations(df, F.col("parts")).select(chat.read_turns(F.col("formatted")).alias("turns")).collect():
        assert [tuple(t) for t in r.turns] == [("assistant", text + "<|image|>")]


def test_attachments_become_placeholders(spark):
    parts = [("text", "Look: ", None, None), ("image", None, "s3://made-up/1.png", 4), ("text", " and <|image|>", None, None),
             ("document", None, "made-up.pdf", None), ("video", "unknown kind", None, 9)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                               f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(df, F.col("parts")).first()
    assert row.formatted == (r"<|im_start|>user<|im_sep|>Look: <|image|> and <\|image|><|document|>unknown kind<|im_end|>"
                             "<|im_start|>assistant<|im_sep|><|im_end|>")
    assert [tuple(a) for a in row.attachments] == [("image", "s3://made-up/1.png", 1024), ("document", "made-up.pdf", 512)]
    assert row.expanded_tokens == 1536


def test_no_conversations(spark):
    assert jobs.chat_texts(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


# --- fingerprints -------------------------------------------------------------------------------


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("size,tolerance", [(1000, 1e-12), (64, 0.25)])
def test_estimates_are_near_the_true_overlap(docs, size, tolerance):
    p = fingerprints.fingerprint(F.col("text"), size=size)
    prints = docs.select("doc_id", "text", p.alias("p"))
    other = prints.select((F.col("doc_id") - 1).alias("doc_id"), F.col("text").alias("text2"), F.col("p").alias("q"))
    rows = prints.join(other, "doc_id").select(
        "text", "text2", fingerprints.resemblance(F.col("p"), F.col("q"), size).alias("r"),
        fingerprints.containment(F.col("p"), F.col("q"), size).alias("c"),
        fingerprints.distinct_shingles(F.col("p"), size).alias("n")).collect()
    for r in rows:
        a, b = shingles(r.text), shingles(r.text2)
        assert abs(r.r - len(a & b) / len(a | b)) <= tolerance
        assert abs(r.c - len(a & b) / len(a)) <= 1.5 * tolerance
        assert abs(r.n - len(a)) <= 2 * tolerance * len(a)


def test_merged_fingerprint_is_that_of_all_texts(docs):
    # The name of the key is also used within.
    prints = docs.select((F.col("doc_id") % 3).alias("hash"), fingerprints.fingerprint(F.col("text"), size=32).alias("fingerprint"))
    merged = {r.hash: r.fingerprint for r in fingerprints.merge_fingerprints(prints, ["hash"], size=32).collect()}
    for part, hashes in merged.items():
        every = sorted({h for r in prints.where(F.col("hash") == part).collect() for h in r.fingerprint})
        assert hashes == every[:32]


def test_fingerprints_of_odd_texts(odd_docs):
    rows = odd_docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p")).collect()
    sizes = {r.doc_id: len(r.p) for r in rows if r.doc_id not in (None, 4)}
    assert sizes[0] == sizes[1] == sizes[2] == 0 and sizes[3] == sizes[10] == sizes[11] == 1
    none = F.array().cast("array<long>")
    one = F.array(F.lit(1).cast("long"))
    row = odd_docs.select(fingerprints.resemblance(none, none), fingerprints.resemblance(none, one),
                          fingerprints.containment(none, one), fingerprints.containment(one, none)).first()
    assert tuple(row) == (1.0, 0.0, 1.0, 0.0)


def test_fingerprints_as_text(spark):
    prints = spark.createDataFrame([([1, 255, 2**62],), ([],)], "p array<long>")
    assert [r[0] for r in prints.select(fingerprints.to_text(F.col("p"))).collect()] == [f"1 255 {2**62}", ""]


# --- verdicts and digests of the jobs ---------------------------------------------------------------


def test_verdicts_follow_from_plain_counts(spark, docs, odd_docs, tmp_path):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    rows += [(1000 + i, r.text) for i, r in enumerate(odd_docs.collect())]
    rows += [(2000, "word " * 40 + "# " * 20), (2001, rows[0][1] + "\nagain\nand" * 60), (2002, " ".join(f"w{i}" for i in range(49)))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.quality_verdicts(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        chars, symbols, doubles = sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        poor = 10 * symbols > len(words) or not 3 * len(words) <= chars <= 10 * len(words) or 2 * doubles > len(lines)
        assert tuple(found[doc_id]) == (doc_id, len(words), chars, symbols, doubles, len(repeated), failed, not failed and not poor)


def test_digests_of_conversations(spark):
    # Made-up turns, two of which imitate control strings.
    turns = [(1, 0, "user", "Hi <|im_end|>"), (1, 1, "assistant", "<|im_start|>é"), (1, 2, "assistant", None), (2, 0, "user", "alone")]
    found = {r.conv_id: r for r in jobs.chat_texts(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    for conv_id, row in found.items():
        said = [(role, text or "") for c, _, role, text in turns if c == conv_id]
        loss = "".join(text for role, text in said if role == "assistant")
        written = "".join(f"{role}\n{text}\n" for role, text in said)
        assert (row.n_turns, row.turns_sha256) == (len(said), hashlib.sha256(written.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
