"""Models trained on listings: price prediction, attribute imputation, segmentation and risk scoring."""
