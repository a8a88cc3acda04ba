"""Statistical models for prices and complaints: model fitting, forecasting, classification and similarity search."""
