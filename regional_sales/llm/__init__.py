"""Preparation of text corpora for language-model training on Spark.

Each module holds one operator over a table of documents: `toxicity`,
`line_rules`, `exact_dedup`, `near_dedup`, `packing`, `token_counts`,
`pieces`, `weak_quality`, `lm_difference`, `license_scan`,
`source_divergence`, `disclosure` and `token_alignment`. `queries`
applies each of them to a whole folder of tables.
"""
