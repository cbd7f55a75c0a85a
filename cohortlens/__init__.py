"""cohortlens: customer-adoption analytics on Spark.

Works out which company and account owner each platform member and each
lesson-consumption row belongs to, by exact, accent-insensitive and
substring matching of company names against the account roster, leaves out
churned accounts, and computes adoption rates, follow-up lists and content
rankings as DataFrame operations.
"""
