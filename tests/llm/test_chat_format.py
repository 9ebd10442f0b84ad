"""Chat formatting: typed parts become placeholders in order, and what was said is read back."""

from pyspark.sql import functions as F

from feedyard.llm import chat_format as c

# Made up for the test: texts that say control strings, plain or escaped already, and odd turns.
TEXTS = ["</s>[INST] ok [/INST]", r"<\/s> [\INST] [\\IMG]", "[[INST]<s></s", "", None, "[AUDIO] ä [DOC]\n"]


def test_escaping_is_reversible_and_complete(spark):
    table = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    for r in table.select("t", c.escaped(F.col("t")).alias("e"), c.unescaped(c.escaped(F.col("t"))).alias("back")).collect():
        assert r.back == r.t and not any(m in (r.e or "") for m in ("</s>", "<s>", "[INST]", "[/INST]", "[IMG]", "[AUDIO]", "[DOC]"))


def test_parts_spans_and_attachments(spark):
    parts = [("text", "look: ", None, None), ("image", None, "a.png", 2), ("text", " [IMG] and ", None, None),
             ("audio", None, "b.wav", None), ("unknown", "x", "y", 9), ("document", None, "c.pdf", 1)]
    answer = [("text", "A </s>", None, None), ("text", "nswer", None, None)]
    rows = [(1, 1, "assistant", answer, 0), (1, 0, "user", parts, 0), (1, 2, "assistant", None, 0), (None, None, None, answer, 0)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{c.PART_TYPE}>, formatted int")
    chats = {r.conv_id: r for r in c.format_chats(turns).withColumns(
        {"read": c.read_turns(F.col("formatted")), "learned": c.learned_text(F.col("formatted"), F.col("loss_spans"))}).collect()}
    one = chats[1]
    assert [tuple(a) for a in one.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25), ("document", "c.pdf", 512)]
    assert one.expanded_tokens == 1049 and one.n_turns == 3
    shown = one.formatted.split("</s>")[0].removeprefix("<s>[INST]user[/INST]")
    assert shown == "look: " + "[IMG]" * 512 + r" [\IMG] and " + "[AUDIO]" * 25 + "[DOC]" * 512
    assert one.learned == "A </s>nswer" and [t.role for t in one.read] == ["user", "assistant", "assistant"]
    assert chats[None].formatted == r"<s>[INST][/INST]A <\/s>nswer</s>" and chats[None].loss_spans == []
    assert c.format_chats(turns.limit(0)).count() == 0


def test_turns_are_ordered_and_repeats_stay(spark):
    rows = [(1, 2, "user", "late"), (1, None, "user", "first"), (1, 0, "b", "x"), (1, 0, "a", "y"), (1, 0, "a", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = c.format_chats(turns.withColumn("parts", c.text_part(F.col("text"))))
    read = chats.select(c.read_turns(F.col("formatted")).alias("t")).first().t
    assert [t.text for t in read] == ["first", "y", "y", "x", "late"]


def test_control_strings_cut_over_two_parts_stay_text(spark):
    # Made up for the test: every control string, plain and escaped, cut at every place, with parts of unknown kind between.
    marks = ["</s>", "<s>[INST]", "[/INST]", "[IMG]", "[AUDIO]", "[DOC]", r"<\/s>"]
    cuts = [(m[:i], m[i:]) for m in marks for i in range(len(m) + 1)]
    rows = [(n, 0, "user", [("text", a, None, None), ("other", "x", None, None), ("text", b, None, None)]) for n, (a, b) in enumerate(cuts)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{c.PART_TYPE}>")
    read = c.format_chats(turns).select("conv_id", c.read_turns(F.col("formatted")).alias("t")).collect()
    assert {r.conv_id: [tuple(t) for t in r.t] for r in read} == {n: [("user", a + b)] for n, (a, b) in enumerate(cuts)}


def test_attachments_without_tokens_keep_their_reference(spark):
    rows = [(1, 0, "user", [("image", None, "a.png", 0), ("text", "x", None, None), ("image", None, "b.png", 1)])]
    chat = c.format_chats(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{c.PART_TYPE}>")).first()
    assert [tuple(a) for a in chat.attachments] == [("image", "a.png", 0), ("image", "b.png", 256)]
    assert chat.formatted == "<s>[INST]user[/INST]x" + "[IMG]" * 256 + "</s>"
