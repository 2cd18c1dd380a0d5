"""Models trained on the readings: clustering, classification, forecasting and track estimation."""
