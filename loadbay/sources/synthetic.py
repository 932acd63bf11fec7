"""Generate synthetic contacts in bulk to test publishing and loading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each synthetic name is a prefix, an infix and a suffix, giving 6,912 combinations.
_NAME_PREFIXES = "Al Bel Cor Dan El Fen Gar Hal Is Jor Kel Lor Mar Nor Or Pel Quin Ros Sal Tor Ul Ver Wen Zor"
_NAME_INFIXES = "a e i o u an el in or us ad em iv ol ur ast"
_NAME_SUFFIXES = (
    "na ra lia ton son den ric mar ley wick ford nis vin dor tha bel mond sen"
)
_STREET_TYPES = ("Street", "Avenue", "Road", "Lane", "Court", "Terrace", "Way", "Place")
_REGIONS = ("XA", "XB", "XC", "XD", "XE", "XF", "XG", "XH")
_DOMAINS = ("example.com", "example.org", "example.net")


def generate_contacts(spark: SparkSession, count: int, seed: int = 42) -> DataFrame:
    """Generate ``count`` contacts with a zero-based ``row_no``."""
    return synthesize_contacts(spark.range(count).toDF("row_no"), seed)


def stream_contacts(spark: SparkSession, per_second: int, seed: int = 42) -> DataFrame:
    """Generate the same contacts as ``generate_contacts`` as an unbounded stream."""
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", per_second).load()
    return synthesize_contacts(rate_df.selectExpr("value AS row_no"), seed)


def synthesize_contacts(row_numbers_df: DataFrame, seed: int) -> DataFrame:
    """Generate one contact per row, derived deterministically from ``row_no`` and the seed."""

    def random_int(salt: str, low: int, high: int) -> Column:
        hash_expr = f"xxhash64({seed:d}L, '{salt}', row_no)"
        return F.expr(f"int(pmod({hash_expr}, {high - low + 1})) + {low}")

    def random_choice(salt: str, options: Sequence[str]) -> Column:
        return F.get(
            F.split(F.lit(" ".join(options)), " "),
            random_int(salt, 0, len(options) - 1),
        )

    def random_name(salt: str) -> Column:
        parts = enumerate((_NAME_PREFIXES, _NAME_INFIXES, _NAME_SUFFIXES))
        return F.concat(
            *(random_choice(f"{salt} {i}", options.split()) for i, options in parts)
        )

    house_number = random_int("house", 1, 9999)
    street = F.concat_ws(
        " ", house_number, random_name("street"), random_choice("kind", _STREET_TYPES)
    )
    region = F.concat_ws(
        " ", random_choice("region", _REGIONS), random_int("postal code", 10000, 99999)
    )
    # 555 is not a valid area code, so none of these numbers can be dialled.
    phone = F.concat_ws(
        "-",
        F.lit("555"),
        random_int("exchange", 100, 999),
        random_int("line", 1000, 9999),
    )
    local_part = F.concat_ws(
        ".", random_name("given"), random_name("family"), random_int("mailbox", 1, 999)
    )
    return row_numbers_df.select(
        "row_no",
        F.concat_ws(" ", random_name("given"), random_name("family")).alias("name"),
        F.concat_ws("\n", street, F.concat_ws(", ", random_name("town"), region)).alias(
            "address"
        ),
        phone.alias("phone"),
        F.concat_ws("@", F.lower(local_part), random_choice("domain", _DOMAINS)).alias(
            "email"
        ),
    )
