"""Equal-width binning between a minimum and a maximum value."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import floor, least, lit


@dataclass(frozen=True)
class Bins:
    """Equal-width bins. The last bin includes `high`. If `low` equals `high`, all values fall in the first bin."""

    low: float
    high: float
    count: int

    def number(self, value: Column) -> Column:
        """Return the 1-based bin number of a value."""
        if self.low == self.high:
            return lit(1)
        bin_index = floor(self.count * (value - self.low) / (self.high - self.low))
        return least(bin_index + 1, lit(self.count)).cast("int")

    def upper_edge(self, bin_number: Column) -> Column:
        return self.low + bin_number * (self.high - self.low) / self.count

    def lower_edge(self, bin_number: Column) -> Column:
        return self.upper_edge(bin_number - 1)
