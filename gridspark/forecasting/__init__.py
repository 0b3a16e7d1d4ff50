"""ML models: day-ahead forecasts, spike probability, load shapes and procurement cost forecasts."""
