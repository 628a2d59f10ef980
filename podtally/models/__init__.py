"""Models trained on traffic to estimate what reference lists and the counting rule cannot."""
