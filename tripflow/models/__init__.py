"""Models trained on trip data: k-means clustering, fare regression and demand forecasting."""
