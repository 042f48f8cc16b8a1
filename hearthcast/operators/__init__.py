"""DataFrame transformations.

Shared utilities: keys, joins, years, running, findings
Workbooks:        sheets, catalog, workbook_checks, versions
Typed sheets:     study_checks, outliers, repairs, revisions
Forecast model:   baseline, emissions, adoption, uptake
Result analysis:  reports, measures, scenarios, targets
Statistics:       profiles, trends, sampling, clusters, imputation
"""
