"""Lookup joins that broadcast the lookup table only if its measured size is within the threshold."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.frames import project
from tillstream.storage import materialize

BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64
NUM_SALTS = 32


@dataclass(frozen=True)
class Lookup:
    """A lookup table and an upper bound on its size in bytes."""

    rows: DataFrame
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    def pinned(self) -> "Lookup":
        """Return a materialized snapshot that is unaffected by later changes to the source files."""
        return Lookup(materialize(self.rows), self.size_bytes)

    def attach(self, facts: DataFrame, on: str) -> DataFrame:
        """Left-join the lookup to ``facts`` on a SQL condition that includes an equality.

        A lookup that is too large to broadcast uses a salted shuffle join, which spreads the
        fact rows of a skewed key across many tasks.
        """
        if self.fits_broadcast:
            return facts.join(F.broadcast(self.rows), F.expr(on), "left")
        salted_df = project(facts, "*", fact_salt=f"pmod(hash(*), {NUM_SALTS})")
        replicated_df = project(
            self.rows, "*", copy_salt=f"explode(sequence(0, {NUM_SALTS - 1}))"
        )
        joined_df = salted_df.join(
            replicated_df, F.expr(f"({on}) AND fact_salt = copy_salt"), "left"
        )
        return joined_df.drop("fact_salt", "copy_salt")

    def restrict(self, facts: DataFrame, on: str) -> DataFrame:
        """Semi-join ``facts`` with the lookup, avoiding a shuffle if the lookup can be broadcast."""
        hint = "broadcast" if self.fits_broadcast else "shuffle_hash"
        return facts.join(self.rows.hint(hint), F.expr(on), "semi")


def size_bound_expr(text: str, copies: str = "1") -> str:
    """Return a SQL aggregate bounding the bytes in ``copies`` of each row (``text`` plus a few numbers)."""
    return f"coalesce(sum(({copies}) * ({ROW_BYTES}L + coalesce(octet_length({text}), 0))), 0)"


def estimate_size_bytes(rows: DataFrame, text: str = "''", copies: str = "1") -> int:
    """Evaluate ``size_bound_expr`` over ``rows``."""
    return rows.selectExpr(size_bound_expr(text, copies)).first()[0]
