"""Format preference pairs: one shared prompt, two completions and what of them to train on.

Only DataFrame functions are used, and a conversation is never gathered into
one row, so it may have any number of turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.session import stored

HEADER = "<|im_start|>{role}\n"
FOOTER = "<|im_end|>\n"


def format_preferences(chosen: DataFrame, rejected: DataFrame, header: str = HEADER, footer: str = FOOTER,
                       trained_role: str = "assistant") -> DataFrame:
    """Render the chosen and the rejected conversation of every pair around their common beginning.

    Both tables hold turns: pair_id, turn, role and text; other columns are
    not read.  Returns a row per rendered turn: pair_id, part (``prompt``,
    ``chosen`` or ``rejected``), turn, role, content and masked_chars, the
    number of leading characters without a loss.  Joined in order of turn, the
    rows of a part are its text.

    The prompt is the longest run of first turns equal in role and text, and
    appears once.  In the completions the turns of ``trained_role`` count from
    behind their header on; all other turns and the prompt are masked.  Two
    equal conversations are all prompt; one that only continues the other
    leaves that one without a completion.  A null text is an empty one, a null
    role is written as an empty one, and turns without a number or a pair_id
    are left out.  Turns that share a number are compared and kept together.
    """
    turns = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected"))
    content = F.xxhash64("role", "text")
    is_chosen = F.col("part") == "chosen"

    def of(condition):
        value = F.when(condition, content)
        return F.struct(F.count(value).alias("n"), F.min(value).alias("least"), F.max(value).alias("most"),
                        F.bit_xor(value).alias("mixed"))

    # Only hashes of the turns meet here, a pair's turns each on their own.
    compared = turns.groupBy("pair_id", "turn").agg(of(is_chosen).alias("a"), of(~is_chosen).alias("b"))
    forks = stored(compared.groupBy("pair_id").agg(F.min(F.when(~F.col("a").eqNullSafe(F.col("b")), F.col("turn")))
                                                   .alias("fork")), "forks")
    head, tail = header.split("{role}")
    opening = F.concat(F.lit(head), F.col("role"), F.lit(tail))
    rendered = F.concat(opening, "text", F.lit(footer))
    common = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    trained = ~common & (F.col("role") == trained_role)
    return (turns.join(forks, "pair_id").filter(is_chosen | ~common)
            .select("pair_id", F.when(common, "prompt").otherwise(F.col("part")).alias("part"), "turn", "role",
                    rendered.alias("content"),
                    F.when(trained, F.length(opening)).otherwise(F.length(rendered)).alias("masked_chars")))


def _turns(conversation: DataFrame, part: str) -> DataFrame:
    return (conversation.filter(F.col("pair_id").isNotNull() & F.col("turn").isNotNull())
            .select("pair_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"), F.lit(part).alias("part")))
