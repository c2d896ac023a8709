"""DataFrame-in, DataFrame-out operators.

* ``star``          store and product dimensions, the fact, enriched sales rows
* ``joins``         size-checked dimension joins with a salted fallback
* ``quality``       data-quality checks and quarantine rules
* ``metrics``       revenue and traffic breakdowns
* ``distribution``  summary statistics, histograms and sketches
* ``inference``     ANOVA, t-tests, chi-square and correlations
* ``timeseries``    moving averages, splits, trends and calendar features
* ``forecast``      the calendar-feature revenue model and forecasts
* ``merge``         merging till batches into the fact
"""
