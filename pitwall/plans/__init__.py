"""Jobs and reports: one function per named query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of stored tables (see :mod:`pitwall.sources.tables`).
Optional keyword parameters (driver lists, sessions, ...) have the documented
defaults.  Jobs that store results write under the session's store folder
(:mod:`pitwall.session`) and return what they stored, read back.
"""
