"""Query functions that compute each result from a Spark session and an input folder.

Each call starts from the raw tables. To clean the ledger once and compute several results, use
`outlay.plans.analysis.Analysis` or `outlay.plans.phases.run_analysis`. Jobs that write results
take an `output_dir`, which defaults to a temporary folder with the lifetime of the application.

The `.sql` file next to a query defines its result in plain SQL; see `outlay.queries.definitions`.
"""
