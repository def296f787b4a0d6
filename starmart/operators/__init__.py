"""DataFrame-to-DataFrame operators: typing, model building, keys, checks,
profiles, reports, estimates, graphs and models. Each takes column names or
seeds as arguments; ``starmart.schema`` binds them to the catalogue."""
