"""The jobs: each reads the app's tables, composes operators, writes what it must, and returns its main result.

Every job takes a session and ``data``, the folder or catalog database of the tables. Its other parameters are
keywords, which the command line offers as options. Jobs that write take an ``output`` folder and use a new scratch
folder without one; give a retry the same ``output`` so that it replaces or resumes the earlier attempt.
"""
