"""Models trained on posts: user retention, comment prediction, activity segmentation and tag suggestions."""
