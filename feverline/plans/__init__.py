"""Predefined plans: functions that take a session and a data directory, run one job or report, and return its rows.

Plans that write output accept a ``destination`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Pass the same directory again to update or resume. Each module has a companion ``*_sql``
module with a reference implementation in plain DuckDB SQL, which the tests compare results against.
"""
