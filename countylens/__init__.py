"""County lending analytics on Spark.

Loads landed loan, payroll, census, election and rural-urban data into bronze,
silver and gold layers, reconciles county names and codes, builds a county
feature table and fits least-squares models with their diagnostics. Every step
is a DataFrame job; only k x k matrices of the regression reach the driver.
"""

__all__ = ["session", "tables"]
