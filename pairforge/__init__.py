"""pairforge: Spark-native preparation and evaluation of (noisy, clean) text pairs.

The library cuts text into short chunks, injects reproducible spelling,
phonetic, diacritic, grammar, encoding and word-boundary errors into
code-mixed Sinhala-English text, cleans, deduplicates, shuffles and splits
pair corpora, and scores corrector output with CER, WER, BLEU, ROUGE and
exact match.  Everything is expressed with DataFrame operations and native
Spark SQL expressions so that Catalyst can prune, push down and parallelise
the work; random draws are seeded hashes of row keys, so results do not
depend on partitioning, retries or cluster size.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
