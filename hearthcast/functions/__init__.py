"""Native column expressions. These run entirely in the JVM and never trigger a Spark job."""
