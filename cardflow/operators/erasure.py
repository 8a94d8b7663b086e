"""Finding what the archive and the detail store hold of given cards.

`cards` has a column `card`: the digits of a card number, without blanks and dashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.keys import card_digits
from cardflow.operators.transactions import decode_messages


def lines_of_cards(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Archive lines of transactions made with the cards.

    Of a line that can't be decoded, such as one cut off, each longest stretch of
    digits, blanks and dashes counts as a card number.
    """
    decoded = decode_messages(lines, value_col="line")
    stretches = F.regexp_extract_all("line", F.lit("([0-9 -]+)"), F.lit(1))
    numbers = F.when(F.col("decodable"), F.array(card_digits(F.col("card_number")))).otherwise(F.transform(stretches, card_digits))
    found = decoded.select(*lines.columns, F.explode(F.array_distinct(numbers)).alias("card"))
    return found.join(cards.select("card").distinct(), "card", "left_semi").select(*lines.columns)


def details_of_cards(details: DataFrame, cards: DataFrame) -> DataFrame:
    """Stored detail rows of the cards."""
    return details.join(cards.distinct(), card_digits(details["card_number"]) == cards["card"], "left_semi")


def renumbered(lines: DataFrame) -> DataFrame:
    """Archive lines with the numbers of each file running from 1 again, in their old order."""
    place = F.row_number().over(Window.partitionBy("file_path").orderBy("line_no", "line"))
    return lines.withColumn("line_no", place)
