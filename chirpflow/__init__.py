"""chirpflow: Spark jobs that turn raw tweet captures into an interaction graph,
text features and a per-user contact export.

Subpackages:

- ``sources``: readers and writers (tweets, JSON dump lines, word lists,
  loader lines and cells, stored stages).
- ``functions``: column expressions (time parsing, URL and word rules, scores).
- ``operators``: DataFrame-to-DataFrame steps.
- ``plans``: the end-to-end jobs and the named queries over a folder of tables.
- ``streaming``: the same jobs kept current as captures arrive.
"""
