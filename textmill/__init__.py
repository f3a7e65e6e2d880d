"""textmill: batch and streaming jobs over line-oriented text as Spark DataFrame plans.

``functions`` holds column expressions, ``sources`` readers and sinks,
``operators`` reusable steps, ``plans`` the reports and jobs over a folder of
tables, ``streaming`` the Structured Streaming jobs, and ``cli`` the command
line for path-to-path runs.
"""

__version__ = "0.1.0"
