"""DataFrame-to-DataFrame jobs: gift report, word counts, ranking,
aggregations, the versioned cell store, sketches and materialisation."""
