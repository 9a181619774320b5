"""Prediction and segmentation models trained on bookings and the weather archive."""
