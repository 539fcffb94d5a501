"""Conversation jobs: JSON-lines ingest with validation and quarantine,
service request limits, system-message folding, token rendering with a
training mask, completion prompts, mask runs, the JSON-lines sink and the
fine-tuning task mixture.

Lines are parsed once with ``try_parse_json`` into Spark's variant type,
so validation is JVM-side column logic over one row per line.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenmill.functions.text import is_blank, md5_key, pretokens
from tokenmill.operators.ordering import dense_positions
from tokenmill.operators.tokenize import VocabHandle, encode_pieces
from tokenmill.session import scratch_root
from tokenmill.sources.tables import read_table

PART = T.StructType([T.StructField("type", T.StringType()), T.StructField("text", T.StringType())])
MESSAGE = T.StructType([T.StructField("role", T.StringType()),
                        T.StructField("parts", T.ArrayType(PART))])
MESSAGES = T.ArrayType(MESSAGE)

PART_TYPES = ("text", "python", "python_output")

# Special tokens of the chat format, by name.
SPECIAL_NAMES = {
    "bos": "<|bos|>", "user_start": "<|user_start|>", "user_end": "<|user_end|>",
    "assistant_start": "<|assistant_start|>", "assistant_end": "<|assistant_end|>",
    "python_start": "<|python_start|>", "python_end": "<|python_end|>",
    "output_start": "<|output_start|>", "output_end": "<|output_end|>",
}


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _messages_variant(v: Column) -> Column:
    """The message array of a parsed line: the line itself when it is an
    array, else its 'messages' field when that is an array."""
    return F.coalesce(F.expr("try_variant_get(_v, '$', 'array<variant>')"),
                      F.expr("try_variant_get(_v, '$.messages', 'array<variant>')"))


def parse_lines(chat_lines: DataFrame, repeats: bool = True) -> DataFrame:
    """One row per (file, line_no) with the trimmed line, parse result
    ``_v`` and message array ``_m`` (array<variant>, null if no array).
    Without ``repeats`` no line comes twice in the input."""
    lines = chat_lines.dropDuplicates(["file", "line_no"]) if repeats else chat_lines
    lines = lines.withColumn("_line", F.regexp_replace("line", r"(?U)^\s+|\s+$", ""))
    # The parser stops after the first value.  A line is one JSON value if it
    # is good both as a field and as the only element of an array.
    alone = F.expr("try_variant_get(try_parse_json(concat('[', _line, ']')), '$', 'array<variant>')")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), F.col("_line"), F.lit("}")))
    lines = lines.withColumn("_alone", alone).withColumn(
        "_v", F.when((F.size("_alone") == 1) & field.isNotNull(), F.get("_alone", F.lit(0)))).drop("_alone")
    return lines.withColumn("_m", _messages_variant(F.col("_v")))


_ROLE = "try_variant_get(m, '$.role', 'string')"
_CONTENT_T = "schema_of_variant(variant_get(m, '$.content'))"
_CONTENT_S = "try_variant_get(m, '$.content', 'string')"
_PARTS = "try_variant_get(m, '$.content', 'array<variant>')"

# Every message's fields, extracted from the variant once.
_FIELDS = (
    "transform(_m, m -> named_struct("
    f"'role', {_ROLE}, 'ctype', {_CONTENT_T}, 'text', {_CONTENT_S}, "
    f"'parts', transform({_PARTS}, p -> named_struct("
    "'ttype', schema_of_variant(variant_get(p, '$.type')), 'type', try_variant_get(p, '$.type', 'string'), "
    "'xtype', schema_of_variant(variant_get(p, '$.text')), 'text', try_variant_get(p, '$.text', 'string')))))"
)
_CONTENT_OK = (
    "forall(_f, m -> (coalesce(m.ctype = 'STRING', false) and not (m.text rlike '(?U)^\\\\s*$')) "
    "or coalesce(m.role = 'assistant' and m.parts is not null and forall(m.parts, p -> "
    "p.ttype = 'STRING' and p.type in ('text', 'python', 'python_output') and p.xtype = 'STRING'), false))"
)


def classify_lines(chat_lines: DataFrame, repeats: bool = True) -> DataFrame:
    """Every line with ``outcome`` ('ok', 'blank' or a reason code) and,
    for good lines, the canonical ``messages``."""
    p = parse_lines(chat_lines, repeats).withColumn("_f", F.expr(_FIELDS))
    has_sys = F.coalesce(F.expr("get(_f, 0).role = 'system'"), F.lit(False))
    p = p.withColumn("_body", F.when(has_sys, F.expr("slice(_f, 2, greatest(size(_f) - 1, 0))"))
                     .otherwise(F.col("_f")))
    roles_ok = F.expr("forall(zip_with(_body, sequence(0, size(_body) - 1), (m, i) -> "
                      "coalesce(m.role = if(i % 2 = 0, 'user', 'assistant'), false)), x -> x)")
    outcome = (F.when(F.col("_line") == "", "blank")
               .when(F.col("_v").isNull(), "bad_json")
               .when(F.col("_m").isNull(), "bad_shape")
               .when(F.size("_body") < 2, "too_short")
               .when(~roles_ok, "bad_role")
               .when(~F.expr(_CONTENT_OK), "bad_content")
               .otherwise("ok"))
    canonical = F.expr(
        "transform(_f, m -> named_struct('role', m.role, 'parts', "
        "if(m.ctype = 'STRING', array(named_struct('type', 'text', 'text', m.text)), "
        "transform(m.parts, p -> named_struct('type', p.type, 'text', p.text)))))")
    # The outcome and messages leave through a one-row generator: a filter
    # on the outcome then stays above it instead of being pushed into the
    # scan with every parse expression copied into its condition.
    result = F.struct(outcome.alias("outcome"), canonical.alias("_canonical"))
    base = [c for c in p.columns if c not in ("_f", "_body")]
    p = p.select(*base, F.inline(F.array(result)))
    return p.withColumn("messages", F.when(F.col("outcome") == "ok", F.col("_canonical")).cast(MESSAGES)) \
        .drop("_canonical")


def ingest_conversations(chat_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid conversations, quarantine with reasons); blank lines dropped."""
    c = classify_lines(chat_lines)
    good = c.where(F.col("outcome") == "ok").select("file", "line_no", "messages")
    bad = c.where(~F.col("outcome").isin("ok", "blank")).select(
        "file", "line_no", F.col("outcome").alias("reason"), "line")
    return good, bad


def write_ingest(good: DataFrame, bad: DataFrame, out_dir: str) -> None:
    good.write.mode("overwrite").parquet(f"{out_dir}/conversations")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def chat_jsonl_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    good, _ = ingest_conversations(read_table(spark, base_dir, "chat_lines"))
    return good


def validation_counts(chat_lines: DataFrame) -> DataFrame:
    return classify_lines(chat_lines).groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def chat_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation_counts(read_table(spark, base_dir, "chat_lines"))


# ---------------------------------------------------------------- request limits


def check_request_limits(chat_lines: DataFrame, max_messages: int = 500,
                         max_message_chars: int = 8000, max_total_chars: int = 32000) -> DataFrame:
    """The chat service's request rules, in order, for every line holding a
    message array: first broken rule or ok."""
    p = parse_lines(chat_lines).where(F.col("_m").isNotNull())
    role_bad = F.expr(f"exists(_m, m -> coalesce({_ROLE} not in ('user', 'assistant'), true))")
    content_bad = F.expr(f"exists(_m, m -> coalesce({_CONTENT_T} != 'STRING', true) "
                         f"or coalesce({_CONTENT_S} = '', true))")
    lengths = F.expr(f"transform(_m, m -> coalesce(length({_CONTENT_S}), 0))")
    p = p.withColumn("_len", lengths)
    reason = (F.when(F.size("_m") == 0, "empty")
              .when(F.size("_m") > max_messages, "too_many_messages")
              .when(role_bad, "bad_role")
              .when(content_bad, "bad_content")
              .when(F.expr(f"exists(_len, x -> x > {max_message_chars})"), "message_too_long")
              .when(F.expr("aggregate(_len, 0L, (a, x) -> a + x)") > max_total_chars,
                    "conversation_too_long"))
    return p.select("file", "line_no", reason.isNull().alias("ok"), reason.alias("reason"))


def validate_request_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_request_limits(read_table(spark, base_dir, "chat_lines"))


# ---------------------------------------------------------------- system message


def fold_system_message(conversations: DataFrame) -> DataFrame:
    """Remove a leading system message; its text, a blank line, then the
    first user text become that user message's first part."""
    has_sys = F.coalesce(F.expr("messages[0].role = 'system'"), F.lit(False))
    merged = F.expr(
        "concat(array(named_struct('role', messages[1].role, 'parts', concat(array(named_struct("
        "'type', messages[1].parts[0].type, 'text', concat(messages[0].parts[0].text, '\\n\\n', "
        "messages[1].parts[0].text))), slice(messages[1].parts, 2, greatest(size(messages[1].parts) - 1, 0))))), "
        "slice(messages, 3, greatest(size(messages) - 2, 0)))")
    return conversations.withColumn("messages", F.when(has_sys, merged).otherwise(F.col("messages"))
                                    .cast(MESSAGES))


def merge_system_message(spark: SparkSession, base_dir: str) -> DataFrame:
    return fold_system_message(chat_jsonl_ingest(spark, base_dir))


# ---------------------------------------------------------------- rendering


def _chat_pieces(messages: Column) -> Column:
    """A conversation's pre-tokens in one list, with the names of special tokens
    between them.  No pre-token looks like such a name, since it never has
    symbols on both sides of a word."""
    def names(*keys):
        return F.array(*[F.lit(SPECIAL_NAMES[k]) for k in keys])

    def text(part):
        return F.coalesce(pretokens(part["text"]), F.array().cast("array<string>"))

    def wrapped(part):
        return (F.when(part["type"] == "python", F.concat(names("python_start"), text(part), names("python_end")))
                .when(part["type"] == "python_output", F.concat(names("output_start"), text(part), names("output_end")))
                .otherwise(text(part)))

    def said(message):
        parts = F.coalesce(message["parts"], F.array().cast(T.ArrayType(PART)))
        return (F.when(message["role"] == "assistant", F.concat(
                    names("assistant_start"), F.flatten(F.transform(parts, wrapped)), names("assistant_end")))
                .otherwise(F.concat(names("user_start"), F.flatten(F.transform(parts, text)), names("user_end"))))

    return F.concat(names("bos"), F.flatten(F.transform(messages, said)))


def trained_on(ids: np.ndarray, sp: dict[str, int]) -> np.ndarray:
    """1 for each token that the model learns to produce.  ``ids`` are whole
    conversations, one after another; a special token decides for the text
    that follows it."""
    marks = np.flatnonzero(np.isin(ids, [*sp.values()]))
    opens = np.isin(ids[marks], [sp[k] for k in ("assistant_start", "python_start", "python_end", "output_end")])
    mask = np.repeat(opens, np.diff(marks, append=len(ids)))
    mask[marks] = np.isin(ids[marks], [sp[k] for k in ("python_start", "python_end", "assistant_end")])
    return mask.astype(np.int8)


def render_conversations(conversations: DataFrame, vocab: VocabHandle, max_tokens: int = 2048,
                         drop_last: bool = False, append_assistant_start: bool = False,
                         with_mask: bool = True, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Token ids (and mask: 1 = trained on) per conversation.

    BOS; user: user_start, text, user_end (mask 0); assistant:
    assistant_start (0), text parts (1), python parts wrapped in
    python_start/end (1), python_output parts wrapped in output_start/end
    (0), assistant_end (1).  Cut to ``max_tokens``.  ``drop_last`` removes
    the final message first; ``append_assistant_start`` adds the prompt
    token after the cut.  ``keep`` names the columns that stay.
    """
    sp = {k: vocab.special(v) for k, v in SPECIAL_NAMES.items()}
    messages = F.expr("slice(messages, 1, greatest(size(messages) - 1, 0))") if drop_last else F.col("messages")
    staged = conversations.select(*keep, _chat_pieces(messages).alias("_pieces"))
    out = encode_pieces(staged, vocab, {SPECIAL_NAMES[k]: i for k, i in sp.items()},
                        (lambda ids: trained_on(ids, sp)) if with_mask else None)
    for name, last in (("ids", F.lit(sp["assistant_start"])), ("mask", F.lit(0).cast("byte")))[:1 + with_mask]:
        cut = F.slice(name, 1, max_tokens)
        out = out.withColumn(name, F.concat(cut, F.array(last)) if append_assistant_start else cut)
    return out


def render_conversation(spark: SparkSession, base_dir: str, max_tokens: int = 2048) -> DataFrame:
    vocab = VocabHandle(read_table(spark, base_dir, "vocab"))
    conv = merge_system_message(spark, base_dir)
    return render_conversations(conv, vocab, max_tokens)


def render_for_completion(spark: SparkSession, base_dir: str, max_tokens: int = 2048) -> DataFrame:
    vocab = VocabHandle(read_table(spark, base_dir, "vocab"))
    conv = merge_system_message(spark, base_dir)
    conv = conv.where(F.element_at("messages", -1)["role"] == "assistant")
    return render_conversations(conv, vocab, max_tokens, drop_last=True,
                                append_assistant_start=True, with_mask=False)


def mask_runs(rendered: DataFrame) -> DataFrame:
    """Maximal runs of equal mask value: (span_no, mask, start, length)."""
    starts = F.filter(F.sequence(F.lit(0), F.size("mask") - 1),
                      lambda i: (i == 0) | (F.element_at("mask", i + 1) != F.element_at("mask", i)))
    r = rendered.where(F.size("mask") > 0).withColumn("_starts", starts)
    r = r.withColumn("_ends", F.concat(F.slice("_starts", 2, F.size("_starts")), F.array(F.size("mask"))))
    r = r.select("file", "line_no", "mask", F.posexplode(F.arrays_zip("_starts", "_ends")).alias("span_no", "se"))
    return r.select("file", "line_no", F.col("span_no").cast("int"),
                    F.element_at("mask", F.col("se._starts") + 1).alias("mask"),
                    F.col("se._starts").cast("int").alias("start"),
                    (F.col("se._ends") - F.col("se._starts")).cast("int").alias("length"))


def mask_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return mask_runs(render_conversation(spark, base_dir))


# ---------------------------------------------------------------- sink


def conversation_lines(conversations: DataFrame) -> DataFrame:
    """One JSON line per conversation: [{role, content}], content a string
    when the message is a single text part that isn't blank, else the list of
    parts, since the ingest takes blank text only in a list."""
    msg_json = F.transform("messages", lambda m: F.when(
        (F.size(m["parts"]) == 1) & (m["parts"][0]["type"] == "text") & ~is_blank(m["parts"][0]["text"]),
        F.to_json(F.struct(m["role"].alias("role"), m["parts"][0]["text"].alias("content"))))
        .otherwise(F.to_json(F.struct(m["role"].alias("role"), m["parts"].alias("content")))))
    return conversations.select("file", "line_no",
                                F.concat(F.lit("["), F.array_join(msg_json, ","), F.lit("]")).alias("line"),
                                F.size("messages").cast("int").alias("n_messages"))


def write_conversation_lines(lines: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Text files of conversation lines; ``mode`` is 'append' or 'overwrite'."""
    lines.select("line").write.mode(mode).text(out_dir)


def conversations_jsonl_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversation_lines(chat_jsonl_ingest(spark, base_dir))


# ---------------------------------------------------------------- mixture


def build_mixture(conversations: DataFrame, gen_items: DataFrame, seed: int = 42,
                  chat_epochs: int = 2) -> DataFrame:
    """All training examples with their epochs in one seeded shuffled order.
    Positions come from MD5-prefix buckets, never a single-partition sort."""
    chat = conversations.select(F.lit("chat").alias("source"),
                                F.concat_ws(":", "file", F.col("line_no").cast("string")).alias("local_key"),
                                F.lit(chat_epochs).alias("_epochs"))
    gen = gen_items.where(F.col("task").isin("math_word", "spell_count")).select(
        F.when(F.col("task") == "math_word", "math").otherwise("spell").alias("source"),
        F.col("item_id").cast("string").alias("local_key"), F.lit(1).alias("_epochs"))
    allx = chat.unionByName(gen).select("source", "local_key", F.explode(
        F.sequence(F.lit(1), F.col("_epochs"))).alias("epoch"))
    allx = allx.withColumn("_k", md5_key(seed, "source", "local_key", "epoch"))
    # Positions read the key table twice (bucket counts, then rows); it is
    # checkpointed so the conversation lines are parsed once.
    scratch_root(allx.sparkSession)
    allx = allx.checkpoint(eager=True)
    return dense_positions(allx, ["_k", "source", "local_key", "epoch"], F.substring("_k", 1, 3)) \
        .select("source", "local_key", F.col("epoch").cast("int"), "position")


def task_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_mixture(chat_jsonl_ingest(spark, base_dir), read_table(spark, base_dir, "gen_items"))


def build_sequence(conversations: DataFrame, gen_items: DataFrame, block: int = 4096) -> DataFrame:
    """The training examples as one ordered curriculum, without shuffling:
    conversations in (file, line) order, then math items, then spelling
    items, each in item order; ``position`` counts from 0 across all.
    Positions come from buckets monotone in that order (source, file and a
    block of ``block`` lines or item ids), so neither the whole list nor one
    large file is ever ordered by a single task."""
    chat = conversations.select(F.lit(0).alias("_src"), F.lit("chat").alias("source"),
                                F.concat_ws(":", "file", F.col("line_no").cast("string")).alias("local_key"),
                                F.col("file").alias("_k1"), F.col("line_no").cast("long").alias("_k2"))
    gen = gen_items.where(F.col("task").isin("math_word", "spell_count")).select(
        F.when(F.col("task") == "math_word", 1).otherwise(2).alias("_src"),
        F.when(F.col("task") == "math_word", "math").otherwise("spell").alias("source"),
        F.col("item_id").cast("string").alias("local_key"), F.lit("").alias("_k1"),
        F.col("item_id").cast("long").alias("_k2"))
    scratch_root(conversations.sparkSession)
    allx = chat.unionByName(gen).checkpoint(eager=True)  # parsed once, read twice below
    bucket = F.struct("_src", "_k1", F.floor(F.col("_k2") / block).alias("_b"))
    return dense_positions(allx, ["_src", "_k1", "_k2"], bucket).select("source", "local_key", "position")


def task_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_sequence(chat_jsonl_ingest(spark, base_dir), read_table(spark, base_dir, "gen_items"))


# ---------------------------------------------------------------- single turns


def instruction_response_pairs(turns: DataFrame) -> DataFrame:
    """Each user turn with the assistant turn right after it, both trimmed.

    Pairs with a missing or blank side are left out, and equal rows count
    once.  Turns that share a number form every combination."""
    def side(role, name):
        return turns.where((F.col("role") == role) & F.col("turn").isNotNull()).select(
            "conv_id", F.col("turn").cast("long").alias("turn"),
            F.regexp_replace("text", r"(?U)^\s+|\s+$", "").alias(name)).where(F.col(name) != "").distinct()

    replies = side("assistant", "response").withColumn("turn", F.col("turn") - 1)
    return side("user", "instruction").join(replies, ["conv_id", "turn"])


def incomplete_pairs(turns: DataFrame) -> DataFrame:
    """User turns that give no training example, with the reason: a blank
    instruction, or no reply with text in the turn right after it."""
    asked = turns.where((F.col("role") == "user") & F.col("turn").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.regexp_replace("text", r"(?U)^\s+|\s+$", ""), F.lit("")).alias("instruction")).distinct()
    answered = turns.where((F.col("role") == "assistant") & F.col("text").rlike(r"(?U)\S")).select(
        "conv_id", (F.col("turn").cast("long") - 1).alias("turn"), F.lit(True).alias("answered")).distinct()
    reason = F.when(F.col("instruction") == "", "no_instruction").when(F.col("answered").isNull(), "no_response")
    return (asked.join(answered, ["conv_id", "turn"], "left").withColumn("reason", reason)
            .where("reason IS NOT NULL").drop("answered"))


def instruction_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return instruction_response_pairs(spark.read.parquet(f"{base_dir}/conversations.parquet"))
