"""Sources and sinks: tables of the dataset, landed text files, text reports."""
