"""Writers: lossless CSV and warehouse targets."""
