"""Joining a large fact to a dimension.

Dimension tables (stores, products, per-series coefficients, per-store bin
bounds) are usually small, and broadcasting them keeps the fact from being
shuffled at all.  But a dimension's size is not guaranteed: store tables grow
with the business.  :func:`join_dimension` therefore counts at most
``max_broadcast_rows + 1`` rows of the dimension first and broadcasts only
below that bound.  Beyond it the join is a shuffle join whose fact rows are
spread over ``salt_buckets`` sub-keys, so a hot key (one store holding a third
of all lines) is split across many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task.
DEFAULT_MAX_BROADCAST_ROWS = 200_000
# Sub-keys per join key when the dimension is too large to broadcast.
DEFAULT_SALT_BUCKETS = 32

# Rows of one table that every row of another meets in one task.
PAIR_ROWS = 1000

_SALT = "__salt"


# Outcomes of size checks on file-backed dimensions, keyed by the plan and
# the (path, length, modification time) of every input file, so a changed
# file is checked again.
_CHECKED: dict = {}


def _fingerprint(dim: DataFrame):
    files = dim.inputFiles()
    if not files:
        return None
    sc = dim.sparkSession.sparkContext
    conf = sc._jsc.hadoopConfiguration()
    stats = []
    for f in sorted(files):
        path = sc._jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(conf).getFileStatus(path)
        stats.append((f, st.getLen(), st.getModificationTime()))
    return (sc.applicationId, dim.semanticHash(), tuple(stats))


def dimension_fits_broadcast(dim: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows.  Reads no more than
    ``max_rows + 1`` rows to decide, and remembers the answer for unchanged
    input files."""
    key = _fingerprint(dim)
    if key is not None and (key, max_rows) in _CHECKED:
        return _CHECKED[(key, max_rows)]
    fits = dim.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        _CHECKED[(key, max_rows)] = fits
    return fits


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Equi-joins ``fact`` to ``dim`` on the column name(s) ``on``.

    Broadcasts ``dim`` when its row count is within ``max_broadcast_rows``;
    otherwise salts the join so skewed keys spread over ``salt_buckets`` tasks
    (``salt_buckets=1`` gives a plain shuffle join, for nearly unique keys).
    ``how`` is any join type in which ``fact`` is the preserved (left) side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if dimension_fits_broadcast(dim, max_broadcast_rows):
        return fact.join(F.broadcast(dim), keys, how)
    if salt_buckets <= 1:
        # Keys known to be nearly unique need no salting.
        return fact.join(dim, keys, how)
    # The salt is a hash of the whole fact row, so it is the same if a lost
    # task is recomputed; each fact row meets exactly one copy of its
    # dimension rows.
    salted_fact = fact.withColumn(_SALT, F.pmod(F.xxhash64(*[fact[c] for c in fact.columns]), F.lit(salt_buckets).cast("long")))
    salted_dim = dim.withColumn(_SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
    return salted_fact.join(salted_dim, keys + [_SALT], how).drop(_SALT)


def every_pair(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each row of ``left`` with each row of ``right``, two small materialized
    tables without common columns.  The right one is dealt into parts of about
    PAIR_ROWS rows, and the left one is sent to every part, so the pairs are
    made in as many tasks."""
    parts = 1 + right.count() // PAIR_ROWS
    part = F.pmod(F.xxhash64(*right.columns), F.lit(parts)).cast("int")
    copies = left.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return copies.join(right.withColumn("_part", part), "_part").drop("_part")
