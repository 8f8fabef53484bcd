"""cartwise: retail basket analytics on Spark DataFrames.

Raw purchase lines and customer profiles go in; cleaned and enriched lines,
sales trends, RFM segments, demographic breakdowns, product rankings,
co-purchase affinity and data-quality reports come out. Every operator is a
function from DataFrames to a DataFrame, so Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
