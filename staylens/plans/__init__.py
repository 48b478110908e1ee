"""End-to-end jobs and the per-table reports built from the operators.

- ``jobs``: path-to-path jobs (CSV text, inferred CSV, typed and loose Parquet,
  export, refresh-and-publish), each validating its whole input.
- ``history``: the daily couples ranking history, replaced per day.
- ``reports``, ``journeys``, ``loading``, ``steps``, ``sketches``, ``learning``: functions of
  ``(spark, data_dir)`` that read the log tables of a data folder and return a
  DataFrame, with SQL stating the result beside each one that has an exact answer.
- ``deliveries`` and ``job_runs``: the same for deliveries and jobs, writing to
  fresh locations under the shared folder and returning what was written.
"""
