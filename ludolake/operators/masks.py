"""Integer bitmasks that encode subsets of a short list of choices.

Unlike arrays, bitmasks have a fixed width. They are aggregated map-side and in generated code.
"""

from collections import Counter
from collections.abc import Callable, Hashable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, lit, posexplode, when

MAX_CHOICES = 63


def build_bitmask(
    choices: Sequence[Hashable], predicate: Callable[..., Column]
) -> Column:
    """Build a mask with bit i set if choice i meets ``predicate``. Duplicates are tested once."""
    if len(choices) > MAX_CHOICES:
        raise ValueError(f"a mask holds at most {MAX_CHOICES} choices")
    bits_by_choice = Counter()
    for bit, choice in enumerate(choices):
        bits_by_choice[choice] |= 1 << bit
    terms = [
        when(predicate(choice), bits).otherwise(0)
        for choice, bits in bits_by_choice.items()
    ]
    return sum(terms, lit(0).cast("long"))


def explode_bitmask(
    df: DataFrame, mask_column: str, choices: Column, output_column: str
) -> DataFrame:
    """Emit one row per set bit, replacing the mask with that bit's choice in ``output_column``."""
    exploded = df.select(posexplode(choices).alias("_bit", output_column), "*")
    return exploded.filter(bit_get(mask_column, "_bit") == 1).drop("_bit", mask_column)
