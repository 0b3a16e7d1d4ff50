"""DataFrame helpers shared by the operators. All of them run inside the JVM."""

from collections.abc import Callable, Iterable
from contextvars import copy_context
from functools import wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.storage.scratch import materialize, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit words in the id filter, which limits its broadcast to about 20 MB.
_FILTER_WORDS = 1 << 19


def other_columns(df: DataFrame, excluded_names: Iterable[str]) -> list[Column]:
    """Return all columns except `excluded_names`, matched case-insensitively."""
    excluded = {name.lower() for name in excluded_names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` rows uniformly by content hash. Smaller tables are kept in full."""
    sample_key = deterministic_uniform(*map(quoted, df.columns))
    # Pre-filter so that each task does not send `limit` rows to the final top-k merge.
    return (
        df.filter(sample_key * df.count() < 2 * limit + 32)
        .orderBy(sample_key)
        .limit(limit)
    )


def split_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents, without shuffling them, into those possibly in `ids` and those not in it.

    A later join with `ids` then only needs to shuffle the first DataFrame's texts. Membership is
    tested with a fixed-size bitset (a single-hash Bloom filter). Beyond roughly ten million ids
    false positives become increasingly common, which costs time but does not affect results.
    """
    index_col = temp_column_name()
    bits_col = temp_column_name()
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    word_index = F.pmod(F.shiftright(id_hash, 6), _FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(id_hash, 64).cast("int")
    )
    bitset = materialize(
        ids.groupBy(word_index.alias(index_col)).agg(F.bit_or(bit_mask).alias(bits_col))
    )
    joined = documents.join(F.broadcast(bitset), word_index == F.col(index_col), "left")
    is_hit = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit_mask) != 0
    is_hit &= F.col("doc_id").isNotNull()
    return joined.filter(is_hit).drop(index_col, bits_col), joined.filter(~is_hit).drop(
        index_col, bits_col
    )


def storing_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result, then free its intermediate scratch data."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, operator(*args, **kwargs))

    return wrapper
