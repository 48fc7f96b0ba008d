"""Contract-renewal analytics on Spark.

Builds a typed, vendor-resolved award table from raw award versions, links each ended
contract to the later award that most plausibly replaced it, labels whether the vendor
changed, computes point-in-time history features, scores vulnerability with a weighted-vote
rule and learned models, and publishes a ranked watchlist with a weekly digest.

Layout:
    sources/    readers and writers for the raw and published tables
    functions/  Column expressions (parsing, normalisation, text, calendar, votes)
    operators/  reusable DataFrame operators (newest version, as-of prefix sums, sweeps,
                ranking metrics, top-k)
    plans/      the jobs, one function per query, each taking (spark, data_dir)
    streaming/  file-stream ingest of raw award versions with micro-batch upserts
"""

__version__ = "0.1.0"
