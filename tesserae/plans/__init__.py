"""Table models, pipelines and reports for the two domains: listening activity and tennis."""
