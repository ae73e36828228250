"""Machine learning on quarterly percentages: similarity, voting blocs, forecasts and outliers."""
