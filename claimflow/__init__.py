"""Insurance-claims analytics and fraud scoring as reusable Spark DataFrame operators.

Subpackages:

- ``functions``: column expressions (date parsing, number casting, feature scalars).
- ``operators``: generic DataFrame operators (keyed merges, change feeds, quality
  rules, ordinals and seeded sampling, grouped totals).
- ``sources``: table and CSV readers and writers, the versioned keyed-table store
  and the model registry.
- ``plans``: the claims pipeline as batch plans (typing, silver, reports,
  features, training, scoring, explanations).
- ``streaming``: the same pipeline as checkpointed Structured Streaming stages.
"""

__version__ = "0.1.0"
