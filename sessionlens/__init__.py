"""sessionlens: session-value analytics for e-commerce click logs on Spark.

The package turns raw click events into validated event tables, per-user,
per-product and per-session statistics, a session feature matrix, regression
diagnostics and MLlib models that predict the money value of a session.
Everything is a plain function over DataFrames, so steps compose with
``DataFrame.transform`` and Catalyst sees one declarative plan.
"""

__version__ = "0.1.0"
