"""Settings for the standard corpus build: URL rules, mixture weights and shard count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

URL_RULE_SCHEMA = "host string, path string, verdict string"
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Gambling, adult, pharmacy, tracking and spam sites, blocked unless a rule above matches.
BLOCKED_SITES = tuple(
    (f"{site}.example.{tld}", "", "block")
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)

# The curated sources by domain. Any other source is "web".
DOMAINS = {
    "wikis": ("src1", "src2"),
    "books": ("src3", "src4", "src5"),
    "forums": ("src6", "src7", "src8", "src9"),
}
MIX_WEIGHTS = {
    "domain": {"web": 4, "wikis": 2, "books": 3, "forums": 1},
    "lang": {"en": 3},
    "source": {},
}

SHARDS = 16


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    curated = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAINS.items()
    ]
    return F.coalesce(*curated, F.lit("web"))


def shard_dimensions() -> list[Column]:
    """Return the dimensions that readers use to prune shards: language, length and source."""
    return [F.col("lang"), F.log1p("n_chars"), F.col("source")]
