"""Predictive models and planning for delays, risk, forecasting, segmentation and rostering."""
